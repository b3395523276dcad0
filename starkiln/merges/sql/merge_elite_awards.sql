-- The fact of a full load with all elite years.
SELECT *
FROM fact_tendency
