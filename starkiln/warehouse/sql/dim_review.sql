SELECT review_id, user_id, (SELECT max(year) FROM elite_years e WHERE e.user_id = r.user_id) AS year,
    business_id, stars, useful, text, date
FROM kept_reviews r
