SELECT year, standing, count(*) AS number_of_reviews, count(DISTINCT user_id) AS author_count,
    avg(stars) AS average_stars, avg(useful) AS average_useful
FROM (
    SELECT *, year(date)::INTEGER AS year,
        CASE
            WHEN EXISTS (SELECT 1 FROM elite_years e WHERE e.user_id = r.user_id AND e.year = year(r.date))
                THEN 'elite'
            WHEN EXISTS (SELECT 1 FROM elite_years e WHERE e.user_id = r.user_id) THEN 'other_year'
            ELSE 'never'
        END AS standing
    FROM current_reviews r
    WHERE date IS NOT NULL
)
GROUP BY ALL
