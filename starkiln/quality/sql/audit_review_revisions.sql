WITH first_versions AS (
    FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at) = 1
),
totals AS (
    SELECT count(*) AS revised_reviews,
        count(*) FILTER (f.user_id IS DISTINCT FROM l.user_id) AS user_id,
        count(*) FILTER (f.business_id IS DISTINCT FROM l.business_id) AS business_id,
        count(*) FILTER (f.stars IS DISTINCT FROM l.stars) AS stars,
        count(*) FILTER (f.useful IS DISTINCT FROM l.useful) AS useful,
        count(*) FILTER (f.text IS DISTINCT FROM l.text) AS text,
        count(*) FILTER (f.date IS DISTINCT FROM l.date) AS date
    FROM first_versions f
    JOIN current_reviews l USING (review_id)
    WHERE f.loaded_at < l.loaded_at
)
SELECT column_name, revised_reviews, changed_reviews
FROM totals UNPIVOT (changed_reviews FOR column_name IN (user_id, business_id, stars, useful, text, date))
