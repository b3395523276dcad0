SELECT business_id, month_start, coalesce(reviewed, 0) AS number_of_reviews,
    coalesce(visited, 0) AS checkin_count, average_stars
FROM (
    SELECT business_id, date_trunc('month', date)::DATE AS month_start, count(*) AS reviewed,
        avg(stars) AS average_stars
    FROM kept_reviews
    WHERE date IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT business_id, date_trunc('month', visited_at)::DATE AS month_start, count(*) AS visited
    FROM visits
    GROUP BY ALL
) USING (business_id, month_start)
WHERE business_id IN (SELECT business_id FROM businesses)
