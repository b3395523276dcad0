SELECT word, sum(uses)::BIGINT AS occurrences, count(*) AS number_of_reviews, avg(stars) AS average_stars
FROM (
    SELECT review_id, stars, lower(run) AS word, count(*) AS uses
    FROM (SELECT review_id, stars, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS run FROM kept_reviews)
    GROUP BY ALL
)
GROUP BY ALL
