SELECT problem, key_value, count(*) AS row_count
FROM (
    SELECT 'review_repeated' AS problem, review_id AS key_value FROM reviews
    UNION ALL SELECT 'checkin_repeated', business_id FROM checkins
    UNION ALL SELECT 'review_business_missing', business_id FROM reviews ANTI JOIN businesses USING (business_id)
    UNION ALL SELECT 'review_author_missing', user_id FROM reviews ANTI JOIN reviewers USING (user_id)
    UNION ALL SELECT 'elite_user_missing', user_id FROM elite_years ANTI JOIN reviewers USING (user_id)
    UNION ALL SELECT 'checkin_business_missing', business_id FROM checkins ANTI JOIN businesses USING (business_id)
)
WHERE key_value IS NOT NULL
GROUP BY problem, key_value
HAVING count(*) > 1 OR problem LIKE '%missing'
