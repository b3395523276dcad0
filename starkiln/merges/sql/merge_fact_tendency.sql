WITH earlier AS (
    SELECT business_id, review_id, loaded_at
    FROM eligible_reviews
    WHERE loaded_at < '2023-10-01'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
later AS (SELECT business_id, review_id, loaded_at FROM kept_reviews),
differing AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
SELECT business_id, average_stars, useful_reviews, elite_average_stars, elite_count,
    EXISTS (SELECT 1 FROM differing d WHERE d.business_id = f.business_id) AS touched
FROM fact_tendency f
