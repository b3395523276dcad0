-- The last loaded eligible row of every review, with letter-only text.
SELECT * REPLACE (regexp_replace(text, '[^A-Za-z]', ' ', 'g') AS text)
FROM eligible_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
