SELECT year(date)::INTEGER AS year,
    CASE
        WHEN days IS NULL THEN 'undated'
        WHEN days < 0 THEN 'before_date'
        WHEN days <= 1 THEN 'next_day'
        WHEN days <= 7 THEN 'within_week'
        WHEN days <= 31 THEN 'within_month'
        WHEN days <= 366 THEN 'within_year'
        ELSE 'later'
    END AS delay,
    count(*) AS row_count,
    max(days)::INTEGER AS longest_days
FROM (SELECT date, loaded_at::DATE - date::DATE AS days FROM reviews)
GROUP BY ALL
