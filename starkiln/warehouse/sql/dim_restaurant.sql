SELECT business_id,
    CASE
        WHEN regexp_full_match(COLUMNS('flag_(.*)'), '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*') THEN true
        WHEN regexp_full_match(COLUMNS('flag_(.*)'), '(?i)[\s\v]*(f|false|n|no|0)[\s\v]*') THEN false
    END AS "\1"
FROM (
    SELECT business_id,
        attributes.RestaurantsPriceRange2 AS flag_price_range,
        attributes.RestaurantsGoodForGroups AS flag_good_for_groups,
        attributes.RestaurantsTakeOut AS flag_take_out,
        attributes.RestaurantsReservations AS flag_reservations,
        attributes.RestaurantsDelivery AS flag_delivery,
        attributes.RestaurantsTableService AS flag_table_service
    FROM businesses
)
