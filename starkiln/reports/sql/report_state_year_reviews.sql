SELECT count(*) AS number_of_reviews, year(date)::INTEGER AS year, state
FROM kept_reviews
JOIN businesses USING (business_id)
WHERE state = 'VQ'
GROUP BY ALL
