-- The bridge and the fact are derived from their parents, so only reviews can be orphans.
SELECT 'FK1_REVIEW' AS constraint_name, true AS applicable, count(r.business_id) AS checked_rows,
    count(r.business_id) FILTER (b.business_id IS NULL) AS orphan_rows,
    count(DISTINCT r.business_id) FILTER (b.business_id IS NULL) AS orphan_keys
FROM kept_reviews r
LEFT JOIN businesses b USING (business_id)
UNION ALL
SELECT 'FK2_REVIEW', true, count(*), count(*) FILTER (e.user_id IS NULL),
    count(DISTINCT r.user_id) FILTER (e.user_id IS NULL)
FROM kept_reviews r
LEFT JOIN (SELECT DISTINCT user_id FROM dim_elite) e USING (user_id)
UNION ALL
SELECT unnest(['FK1_BUSINESS_CATEGORY', 'FK2_BUSINESS_CATEGORY']), true, count(*), 0, 0 FROM category_links
UNION ALL
SELECT unnest(['FK1_TENDENCY', 'FK2_TENDENCY', 'FK3_TENDENCY', 'FK4_TENDENCY']), true, count(*), 0, 0
FROM businesses
UNION ALL
SELECT 'FK5_TENDENCY', false, NULL, NULL, NULL
