SELECT by_appointment_only, outdoor_seating, accepts_credit_cards, wifi,
    count(*) AS business_count, avg(rating) AS average_rating
FROM rated_businesses
JOIN dim_service USING (business_id)
GROUP BY CUBE (by_appointment_only, outdoor_seating, accepts_credit_cards, wifi)
HAVING count(*) > 0
