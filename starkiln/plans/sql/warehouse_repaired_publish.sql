-- `greatest` skips nulls.
WITH listings AS (
    SELECT business_id
    FROM dim_business
    JOIN dim_service USING (business_id)
    WHERE greatest(
        length(business_id), length(name), length(address), length(city), length(state), length(postal_code),
        length(monday), length(tuesday), length(wednesday), length(thursday), length(friday), length(saturday),
        length(sunday), length(wifi)
    ) <= 4000
        AND greatest(0, abs(latitude), abs(longitude)) < 1e15
        AND business_id NOT IN (SELECT business_id FROM category_links WHERE length(category_name) > 4000)
),
links AS (FROM category_links SEMI JOIN listings USING (business_id)),
members AS (
    SELECT DISTINCT user_id, year
    FROM dim_elite
    WHERE year IS NOT NULL AND length(user_id) <= 4000 AND greatest(0, abs(average_stars)) < 1e15
),
sizes (table_name, row_count) AS (
    SELECT unnest(['business', 'service', 'accessibility', 'restaurant', 'tendency']), count(*) FROM listings
    UNION ALL SELECT 'category', count(DISTINCT category_name) FROM links
    UNION ALL SELECT 'business_category', count(*) FROM links
    UNION ALL SELECT 'elite', count(*) FROM members
    UNION ALL
    SELECT 'review', count(*)
    FROM kept_reviews
    SEMI JOIN members USING (user_id)
    WHERE length(review_id) <= 4000 AND (business_id IS NULL OR business_id IN (FROM listings))
)
SELECT *, 0::BIGINT AS bad_rows, true AS published
FROM sizes
