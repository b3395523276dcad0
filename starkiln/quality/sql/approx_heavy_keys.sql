SELECT column_name, key_value, count(*) AS approx_rows
FROM (SELECT business_id, user_id FROM reviews) UNPIVOT (key_value FOR column_name IN (business_id, user_id))
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM reviews)
