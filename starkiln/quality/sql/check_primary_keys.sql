SELECT table_name,
    count(*) FILTER (present) AS row_count,
    count(*) FILTER (present AND row_key IS NULL) AS null_key_rows,
    count(DISTINCT row_key) FILTER (holders > 1) AS repeated_keys,
    count(*) FILTER (holders > 1) AS repeated_rows
FROM (SELECT *, count(row_key) OVER (PARTITION BY table_name, row_key) AS holders FROM warehouse_keys)
GROUP BY ALL
