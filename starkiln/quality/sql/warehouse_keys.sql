-- One row per row of each warehouse table with its natural key, which is null if any part of it is.
-- Every table also has one row that is not `present`, so that empty tables aren't lost.
SELECT table_name, business_id AS row_key, true AS present
FROM businesses, unnest(['business', 'service', 'accessibility', 'restaurant', 'tendency']) tables (table_name)
UNION ALL SELECT DISTINCT 'category', category_name, true FROM category_links
UNION ALL SELECT 'business_category', business_id || ',' || category_name, true FROM category_links
UNION ALL SELECT 'elite', user_id || ',' || year, true FROM dim_elite
UNION ALL SELECT 'review', review_id, true FROM kept_reviews
UNION ALL SELECT unnest([
    'business', 'service', 'accessibility', 'restaurant', 'tendency', 'category', 'business_category',
    'elite', 'review'
]), NULL, false
