WITH category AS (SELECT DISTINCT category_name FROM category_links),
records AS (
    SELECT 'business' AS table_name, to_json(t) AS record FROM dim_business t
    UNION ALL SELECT 'category', to_json(t) FROM category t
    UNION ALL SELECT 'business_category', to_json(t) FROM category_links t
    UNION ALL SELECT 'service', to_json(t) FROM dim_service t
    UNION ALL SELECT 'accessibility', to_json(t) FROM dim_accessibility t
    UNION ALL SELECT 'restaurant', to_json(t) FROM dim_restaurant t
    UNION ALL SELECT 'review', to_json(t) FROM kept_reviews t
    UNION ALL SELECT 'elite', to_json(t) FROM dim_elite t
    UNION ALL SELECT 'tendency', to_json(t) FROM fact_tendency t
),
tested (table_name, texts, fractions) AS (
    VALUES
        ('business', ['business_id', 'name', 'address', 'city', 'state', 'postal_code', 'monday', 'tuesday',
            'wednesday', 'thursday', 'friday', 'saturday', 'sunday'], ['stars', 'latitude', 'longitude']),
        ('category', ['category_name'], []),
        ('business_category', ['business_id'], []),
        ('service', ['business_id', 'wifi'], []),
        ('accessibility', ['business_id'], []),
        ('restaurant', ['business_id'], []),
        ('review', ['review_id', 'user_id', 'business_id', 'text'], ['stars']),
        ('elite', ['user_id'], ['average_stars']),
        ('tendency', ['business_id', 'business_name'], ['business_stars', 'average_stars', 'elite_average_stars'])
),
cells AS (
    SELECT table_name, column_name, column_name IN texts AS is_text, record ->> column_name AS cell
    FROM (SELECT *, unnest(texts || fractions) AS column_name FROM tested)
    LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, count(cell) AS filled,
    (max(length(cell)) FILTER (is_text))::INTEGER AS max_length,
    count(*) FILTER (if(is_text, length(cell) > 4000, abs(try_cast(cell AS DOUBLE)) >= 1e15)) AS too_wide
FROM cells
GROUP BY ALL
