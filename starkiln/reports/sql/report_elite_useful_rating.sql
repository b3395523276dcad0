SELECT state,
    avg(rating) AS average_business_rating,
    avg(r.stars) FILTER (e.user_id IS NOT NULL AND r.useful = 1) AS elite_useful_rating,
    avg(r.stars) FILTER (e.user_id IS NOT NULL AND r.useful = 0) AS elite_not_useful_rating
FROM rated_businesses
LEFT JOIN kept_reviews r USING (business_id)
LEFT JOIN dim_elite e USING (user_id)
WHERE state IS NOT NULL
GROUP BY ALL
