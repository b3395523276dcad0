WITH screened AS (
    SELECT review_id, loaded_at,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM elite_years e WHERE e.user_id = r.user_id) THEN 'not_elite'
            WHEN text IS NULL THEN 'no_text'
            WHEN length(text) >= 4000 THEN 'too_long'
        END AS rejection
    FROM reviews r
),
judged AS (
    SELECT year(loaded_at)::INTEGER AS load_year,
        CASE
            WHEN rejection IS NOT NULL THEN rejection
            WHEN rank() OVER newest_first > 1 THEN 'superseded'
            WHEN row_number() OVER newest_first > 1 THEN 'copy'
            ELSE 'kept'
        END AS outcome
    FROM screened
    WINDOW newest_first AS (PARTITION BY review_id, rejection ORDER BY loaded_at DESC)
)
SELECT load_year, outcome, count(*) AS row_count
FROM judged
GROUP BY ALL
