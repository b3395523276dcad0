SELECT state, sum(units + 500) // (1000 * count(units)) / 10 AS average_rating
FROM rated_businesses
GROUP BY ALL
