SELECT user_id, year, average_stars, useful
FROM elite_years
JOIN reviewers USING (user_id)
