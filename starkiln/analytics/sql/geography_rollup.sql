WITH placed AS (
    SELECT grain, if(grain <> 'all', state, NULL) AS state, if(grain = 'city', city, NULL) AS city,
        business_id, rating, review_count
    FROM rated_businesses, unnest(['city', 'state', 'all']) grains (grain)
),
authors AS (
    SELECT business_id, list(user_id) AS members
    FROM kept_reviews
    JOIN reviewers USING (user_id)
    GROUP BY ALL
)
SELECT grain, state, city, count(*) AS business_count, avg(rating) AS average_rating,
    avg(review_count) AS average_review_count, len(list_distinct(flatten(list(members)))) AS elite_members
FROM placed
LEFT JOIN authors USING (business_id)
GROUP BY grain, state, city
