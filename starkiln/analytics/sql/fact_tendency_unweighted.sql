SELECT business_id, coalesce(reviews, 0) AS number_of_reviews, average_stars, useful_reviews,
    coalesce(authors, 0) AS elite_count, elite_average_stars
FROM businesses
LEFT JOIN (
    SELECT business_id, count(*) AS reviews, avg(stars) AS average_stars, sum(useful)::BIGINT AS useful_reviews
    FROM kept_reviews
    GROUP BY ALL
) USING (business_id)
LEFT JOIN (
    SELECT business_id, count(*) AS authors, avg(average_stars) AS elite_average_stars
    FROM (SELECT DISTINCT business_id, user_id FROM kept_reviews)
    JOIN reviewers USING (user_id)
    GROUP BY ALL
) USING (business_id)
