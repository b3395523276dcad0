SELECT business_id, state, coalesce(list_sort(list_distinct(string_split(categories, ','))), []) AS categories,
    wifi, wheelchair_accessible, take_out, rating AS average_stars, elite_count
FROM rated_businesses
JOIN dim_service USING (business_id)
JOIN dim_accessibility USING (business_id)
JOIN dim_restaurant USING (business_id)
JOIN fact_tendency USING (business_id)
