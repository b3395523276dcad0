SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY average_rating DESC, rated DESC, category_name)::INTEGER AS place,
    category_name, rated AS rated_businesses, average_rating
FROM (
    SELECT state, category_name, count(*) AS rated, sum(2 * units + 1) // (2 * count(*)) / 10000 AS average_rating
    FROM rated_businesses
    JOIN tidy_links USING (business_id)
    WHERE state IS NOT NULL AND units IS NOT NULL
    GROUP BY ALL
)
WHERE rated >= 3
QUALIFY place <= 10
