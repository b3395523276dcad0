SELECT wifi, round(avg(review_count)) AS average_review_count
FROM businesses
JOIN dim_service USING (business_id)
WHERE wifi IN ('paid', 'no', 'free')
GROUP BY ALL
