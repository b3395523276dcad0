WITH good AS (
    SELECT document ->> 'business_id' AS business_id, exported_at, arg_max(document, line_id) AS document
    FROM feed_lines
    WHERE status = 'ok'
    GROUP BY ALL
),
records AS (
    SELECT business_id, name, state, stars, is_open, NULL::TIMESTAMP AS valid_from FROM businesses
    UNION ALL
    SELECT business_id, document ->> 'name', document ->> 'state', (document ->> 'stars')::DOUBLE,
        (document ->> 'is_open')::BIGINT, exported_at
    FROM good
),
changes AS (
    SELECT *
    FROM records
    QUALIFY (name, state, stars, is_open) IS DISTINCT FROM
        lag((name, state, stars, is_open)) OVER (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
)
SELECT business_id, (row_number() OVER in_order)::INTEGER AS version, name, state, stars, is_open,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
