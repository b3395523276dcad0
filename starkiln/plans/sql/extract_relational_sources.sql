WITH records AS (
    SELECT 'reviewers' AS table_name, to_json(t) AS record FROM reviewers t
    UNION ALL SELECT 'elite_years', to_json(t) FROM elite_years t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
),
copied (table_name, column_names) AS (
    VALUES
        ('reviewers', ['user_id', 'average_stars', 'useful']),
        ('elite_years', ['user_id', 'year']),
        ('reviews', ['review_id', 'user_id', 'business_id', 'stars', 'useful', 'text', 'date', 'loaded_at'])
)
SELECT table_name, column_name, count(record) AS row_count,
    count(record) - count(record ->> column_name) AS null_count,
    count(DISTINCT record ->> column_name) AS distinct_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM copied)
LEFT JOIN records USING (table_name)
GROUP BY ALL
