SELECT lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS chain,
    count(*) AS outlets,
    count(*) FILTER (is_open = 1) AS open_outlets,
    count(DISTINCT state) AS states,
    avg(rating) AS average_rating, min(rating) AS lowest_rating, max(rating) AS highest_rating
FROM rated_businesses
WHERE trim(name, ' ') <> ''
GROUP BY ALL
HAVING count(*) > 1
