WITH cohorts AS (SELECT user_id, min(year) AS cohort FROM dim_elite GROUP BY ALL),
events AS (
    SELECT user_id, year, NULL AS review_id FROM dim_elite
    UNION ALL SELECT user_id, year(date)::INTEGER, review_id FROM kept_reviews
)
SELECT cohort, year,
    count(DISTINCT user_id) FILTER (review_id IS NULL) AS elite_members,
    count(DISTINCT user_id) FILTER (review_id IS NOT NULL) AS writing_members,
    count(review_id) AS number_of_reviews,
    elite_members / any_value(cohort_size) AS retention
FROM events
JOIN cohorts USING (user_id)
JOIN (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort)
WHERE year >= cohort
GROUP BY cohort, year
