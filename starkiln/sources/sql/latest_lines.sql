-- The latest good line of each business.
SELECT document ->> 'business_id' AS business_id, line_id, document
FROM feed_lines
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY exported_at DESC, line_id DESC) = 1
