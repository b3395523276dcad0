-- A visit is tested against the hours that begin on its own day and on the day before.
WITH candidates AS (
    SELECT business_id, visited_at, visited_at::DATE - days_back AS opening_day,
        [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(opening_day)] AS hours,
        try_strptime(regexp_extract(hours, '^(\d\d?:\d\d?)-(\d\d?:\d\d?)$', 1), '%H:%M')::TIME AS opens,
        try_strptime(regexp_extract(hours, '^(\d\d?:\d\d?)-(\d\d?:\d\d?)$', 2), '%H:%M')::TIME AS closes
    FROM visits
    JOIN dim_business USING (business_id), unnest([0, 1]) offsets (days_back)
),
judged AS (
    SELECT business_id, visited_at,
        bool_or(
            visited_at >= opening_day + opens AND visited_at < opening_day + (closes <= opens)::INTEGER + closes
        ) AS is_open
    FROM candidates
    GROUP BY ALL
)
SELECT business_id, isodow(visited_at)::INTEGER AS weekday,
    count(*) AS checkin_count, count(*) FILTER (is_open) AS while_open
FROM judged
GROUP BY ALL
