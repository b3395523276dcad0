SELECT DISTINCT ((units + 5000) // 10000)::INTEGER AS rounded_rating, review_count
FROM rated_businesses
JOIN category_links USING (business_id)
WHERE category_name = 'Restaurants'
