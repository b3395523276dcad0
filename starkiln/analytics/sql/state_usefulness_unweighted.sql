SELECT state,
    CASE WHEN r.useful > 1 THEN 'several' WHEN r.useful = 1 THEN 'one' WHEN r.useful = 0 THEN 'none'
        ELSE 'unknown' END AS votes,
    count(*) AS number_of_reviews, count(DISTINCT user_id) AS author_count, avg(r.stars) AS average_stars
FROM kept_reviews r
JOIN businesses USING (business_id)
JOIN reviewers USING (user_id)
GROUP BY ALL
