SELECT DISTINCT business_id, month_start,
    count(*) OVER (by_month RANGE CURRENT ROW) AS number_of_reviews,
    avg(stars) OVER (by_month RANGE CURRENT ROW) AS month_rating,
    avg(stars) OVER (by_month RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_rating,
    avg(stars) OVER (by_month RANGE UNBOUNDED PRECEDING) AS running_rating
FROM (SELECT business_id, stars, date_trunc('month', date)::DATE AS month_start FROM kept_reviews)
SEMI JOIN businesses USING (business_id)
WHERE month_start IS NOT NULL AND stars IS NOT NULL
WINDOW by_month AS (PARTITION BY business_id ORDER BY month_start)
