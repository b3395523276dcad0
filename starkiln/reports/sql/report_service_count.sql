SELECT list_sum([by_appointment_only, outdoor_seating, accepts_credit_cards]::INTEGER[])::INTEGER
        AS number_of_services,
    avg(rating) AS average_rating
FROM rated_businesses
JOIN dim_service USING (business_id)
GROUP BY ALL
