SELECT list_position(['1', '2', '3', '4'], trim(attributes.RestaurantsPriceRange2, ' ')) AS price_level,
    count(*) AS business_count, avg(rating) AS average_rating, avg(review_count) AS average_review_count
FROM rated_businesses
GROUP BY ALL
