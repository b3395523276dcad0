WITH dated AS (
    SELECT state, year(date) AS year
    FROM kept_reviews
    JOIN businesses USING (business_id)
    WHERE date IS NOT NULL
),
counted AS (
    SELECT calendar.state, calendar.year::INTEGER AS year, count(dated.year) AS number_of_reviews
    FROM (SELECT state, unnest(generate_series(min(year), max(year))) AS year FROM dated GROUP BY state) calendar
    LEFT JOIN dated ON dated.state IS NOT DISTINCT FROM calendar.state AND dated.year = calendar.year
    GROUP BY ALL
)
SELECT *,
    number_of_reviews / nullif(lag(number_of_reviews) OVER by_year, 0) AS growth_factor,
    (sum(number_of_reviews) OVER by_year)::BIGINT AS running_reviews
FROM counted
WINDOW by_year AS (PARTITION BY state ORDER BY year)
