SELECT review_id, business_id, stars, useful, loaded_at, first_batch, last_batch
FROM kept_reviews
JOIN (
    SELECT review_id, min(batch) AS first_batch, max(batch) AS last_batch
    FROM (SELECT review_id, (2 + sign(year(loaded_at) - 2023))::INTEGER AS batch FROM eligible_reviews)
    GROUP BY ALL
) USING (review_id)
