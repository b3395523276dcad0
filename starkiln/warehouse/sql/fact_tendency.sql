-- The measures by their definition: over every combination of review, elite year and category.
SELECT b.business_id, b.name AS business_name, b.review_count, b.stars AS business_stars,
    avg(r.stars) AS average_stars,
    sum(r.useful)::BIGINT AS useful_reviews,
    count(DISTINCT c.category_name) AS category_count,
    avg(e.average_stars) AS elite_average_stars,
    count(DISTINCT e.user_id) AS elite_count
FROM businesses b
LEFT JOIN category_links c ON c.business_id = b.business_id
LEFT JOIN kept_reviews r ON r.business_id = b.business_id
LEFT JOIN dim_elite e ON e.user_id = r.user_id
GROUP BY ALL
