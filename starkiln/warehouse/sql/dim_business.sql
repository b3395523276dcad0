SELECT business_id, name, address, city, state, postal_code, review_count, stars, is_open, latitude, longitude,
    hours.Monday AS monday, hours.Tuesday AS tuesday, hours.Wednesday AS wednesday, hours.Thursday AS thursday,
    hours.Friday AS friday, hours.Saturday AS saturday, hours.Sunday AS sunday
FROM businesses
