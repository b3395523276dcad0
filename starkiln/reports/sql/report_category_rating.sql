SELECT category_name, (sum(units + 5000) // (10000 * count(units)))::DOUBLE AS average_rating
FROM rated_businesses
JOIN category_links USING (business_id)
GROUP BY ALL
