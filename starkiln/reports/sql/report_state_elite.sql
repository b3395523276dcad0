SELECT count(*) AS business_count, avg(elite_count) AS average_elite_count
FROM fact_tendency
JOIN businesses USING (business_id)
WHERE state = 'VQ'
