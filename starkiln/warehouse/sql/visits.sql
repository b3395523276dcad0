-- Each distinct business and real time that the check-in records list.
SELECT DISTINCT business_id, try_strptime(trim(piece, ' '), '%Y-%m-%d %H:%M:%S') AS visited_at
FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM checkins)
WHERE strftime(visited_at, '%Y-%m-%d %H:%M:%S') = trim(piece, ' ') AND year(visited_at) > 0
