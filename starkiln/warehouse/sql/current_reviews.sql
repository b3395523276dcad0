-- The last loaded row of every review.
SELECT *
FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
