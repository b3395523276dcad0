-- The review rows by elite members whose text is short enough to store.
SELECT *
FROM reviews
WHERE user_id IN (SELECT user_id FROM elite_years) AND length(text) < 4000
