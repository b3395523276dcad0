SELECT business_id,
    coalesce(regexp_full_match(COLUMNS('flag_(.*)'), '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*'), false) AS "\1"
FROM (
    SELECT business_id,
        attributes.GoodForKids AS flag_good_for_kids,
        attributes.WheelchairAccessible AS flag_wheelchair_accessible,
        attributes.BikeParking AS flag_bike_parking
    FROM businesses
)
