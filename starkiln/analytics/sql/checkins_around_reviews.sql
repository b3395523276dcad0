-- Review by review, where the job slides a window over daily totals.
SELECT stars, count(*) AS number_of_reviews, avg(earlier) AS checkins_before, avg(later) AS checkins_after
FROM (
    SELECT review_id, stars,
        count(*) FILTER (date::DATE - visited_at::DATE BETWEEN 1 AND 30) AS earlier,
        count(*) FILTER (visited_at::DATE - date::DATE BETWEEN 1 AND 30) AS later
    FROM kept_reviews
    SEMI JOIN businesses USING (business_id)
    LEFT JOIN visits USING (business_id)
    WHERE date IS NOT NULL AND stars IS NOT NULL
    GROUP BY ALL
)
GROUP BY stars
