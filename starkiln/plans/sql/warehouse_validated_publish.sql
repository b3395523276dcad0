-- `greatest` skips nulls. Surrogate ids are unique and have parents by construction.
WITH bad AS (
    SELECT 'business' AS table_name FROM dim_business
    WHERE greatest(
        length(business_id), length(name), length(address), length(city), length(state), length(postal_code),
        length(monday), length(tuesday), length(wednesday), length(thursday), length(friday), length(saturday),
        length(sunday)
    ) > 4000 OR greatest(abs(latitude), abs(longitude)) >= 1e15
    UNION ALL
    SELECT 'category' FROM category_links WHERE length(category_name) > 4000 GROUP BY category_name
    UNION ALL
    SELECT 'service' FROM dim_service WHERE length(wifi) > 4000
    UNION ALL
    SELECT 'elite' FROM dim_elite
    QUALIFY year IS NULL OR count(*) OVER (PARTITION BY user_id, year) > 1 OR abs(average_stars) >= 1e15
    UNION ALL
    SELECT 'review' FROM kept_reviews
    WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
        OR user_id NOT IN (SELECT user_id FROM dim_elite)
    UNION ALL
    SELECT 'tendency' FROM fact_tendency WHERE length(business_name) > 4000 OR abs(elite_average_stars) >= 1e15
)
SELECT table_name, count(*) FILTER (present) AS row_count,
    (SELECT count(*) FROM bad WHERE bad.table_name = k.table_name) AS bad_rows,
    NOT EXISTS (SELECT 1 FROM bad) AS published
FROM warehouse_keys k
GROUP BY table_name
