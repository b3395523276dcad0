SELECT wifi, avg(rating) AS average_rating
FROM rated_businesses
JOIN dim_service USING (business_id)
WHERE wifi IN ('paid', 'no', 'free')
GROUP BY ALL
