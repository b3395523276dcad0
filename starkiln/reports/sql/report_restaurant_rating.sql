SELECT business_type, sum(units + 500) // (1000 * count(units)) / 10 AS average_rating
FROM (VALUES ('Restaurant', true), ('Non-Restaurant', false)) types (business_type, any_flag)
LEFT JOIN dim_restaurant
    ON any_flag = (price_range OR good_for_groups OR take_out OR reservations OR delivery OR table_service)
LEFT JOIN rated_businesses USING (business_id)
GROUP BY ALL
