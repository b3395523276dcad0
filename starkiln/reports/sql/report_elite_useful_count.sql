SELECT state,
    count(review_count) AS business_review_rows,
    count(e.user_id) FILTER (r.useful = 1) AS elite_useful_reviews,
    count(e.user_id) FILTER (r.useful = 0) AS elite_not_useful_reviews
FROM businesses
LEFT JOIN kept_reviews r USING (business_id)
LEFT JOIN dim_elite e USING (user_id)
GROUP BY state
HAVING elite_useful_reviews + elite_not_useful_reviews > 0
