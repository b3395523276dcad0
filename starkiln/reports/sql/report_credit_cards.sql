SELECT ((units + 5000) // 10000)::INTEGER AS rounded_rating,
    count(*) FILTER (accepts_credit_cards) AS accepting,
    count(*) FILTER (NOT accepts_credit_cards) AS not_accepting
FROM rated_businesses
JOIN dim_service USING (business_id)
GROUP BY ALL
