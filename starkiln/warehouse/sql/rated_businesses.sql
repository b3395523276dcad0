-- Every listing with its stored rating, also as `units` of a ten-thousandth. Rounding is done in
-- integers, as (2 * numerator + denominator) // (2 * denominator), so that halves are exact.
SELECT businesses.*, units, units / 10000 AS rating
FROM businesses
LEFT JOIN (
    SELECT business_id, (sum((stars * 20000)::BIGINT) + count(stars)) // (2 * count(stars)) AS units
    FROM kept_reviews
    LEFT JOIN dim_elite USING (user_id)
    GROUP BY business_id
) USING (business_id)
