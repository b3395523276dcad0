SELECT business_id, name AS business_name, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    sum((r.stars * 200)::BIGINT + 1) // (2 * count(r.stars)) / 100 AS average_rating
FROM kept_reviews r
JOIN businesses USING (business_id)
WHERE name = 'Quorvel''s Kitchen'
GROUP BY ALL
