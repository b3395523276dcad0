SELECT business_id, name, address, review_count::DECIMAL(19, 0) AS review_count,
    COLUMNS(['stars', 'latitude', 'longitude'])::VARCHAR::DECIMAL(19, 4),
    COLUMNS(['accepts_credit_cards', 'take_out'])::INTEGER::DECIMAL(1, 0)
FROM dim_business
JOIN dim_service USING (business_id)
JOIN dim_restaurant USING (business_id)
WHERE greatest(length(business_id), length(name), length(address)) <= 4000
    AND greatest(0, abs(stars), abs(latitude), abs(longitude)) < 1e15
