WITH days AS (
    SELECT business_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday,
        unnest([monday, tuesday, wednesday, thursday, friday, saturday, sunday]) AS hours
    FROM dim_business
),
clocks AS (
    SELECT *,
        regexp_full_match(hours, '\d\d?:\d\d?-\d\d?:\d\d?') AS has_shape,
        if(has_shape, regexp_split_to_array(hours, '[:-]'), NULL)::INTEGER[] AS n,
        coalesce(n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60, false) AS is_valid,
        if(is_valid, n[1] * 60 + n[2], NULL) AS opens,
        if(is_valid, n[3] * 60 + n[4], NULL) AS ends
    FROM days
)
SELECT business_id, weekday,
    CASE WHEN hours IS NULL THEN 'not_given' WHEN is_valid THEN 'valid' ELSE 'invalid' END AS status,
    opens, if(ends > opens, ends, ends + 1440) AS closes
FROM clocks
