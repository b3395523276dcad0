WITH pairs AS (SELECT state, category_name AS category, stars FROM businesses JOIN category_links USING (business_id))
SELECT state, category, 0 AS grouping_level, avg(stars) AS average_stars FROM pairs GROUP BY state, category
UNION ALL SELECT state, 'All Categories', 1, avg(stars) FROM pairs GROUP BY state
UNION ALL SELECT 'Total', category, 2, avg(stars) FROM pairs GROUP BY category
UNION ALL SELECT 'Total', 'All Categories', 3, avg(stars) FROM pairs HAVING count(*) > 0
