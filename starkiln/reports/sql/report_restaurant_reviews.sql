SELECT business_type, avg(review_count) AS average_review_count
FROM (VALUES ('Restaurant', true), ('Non-Restaurant', false)) types (business_type, any_flag)
LEFT JOIN dim_restaurant
    ON any_flag = (price_range OR good_for_groups OR take_out OR reservations OR delivery OR table_service)
LEFT JOIN businesses USING (business_id)
GROUP BY ALL
