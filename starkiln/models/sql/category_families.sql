WITH RECURSIVE sizes AS (SELECT category_name, count(*) AS size FROM tidy_links GROUP BY ALL),
sized AS (SELECT * FROM tidy_links JOIN sizes USING (category_name)),
links AS (
    SELECT a.category_name AS source, b.category_name AS target
    FROM sized a
    JOIN sized b USING (business_id)
    GROUP BY a.category_name, b.category_name, a.size, b.size
    HAVING count(*) >= 2 AND 2 * count(*) >= least(a.size, b.size)
),
reached (category_name, relative) AS (
    SELECT category_name, category_name FROM sizes
    UNION
    SELECT category_name, target FROM reached JOIN links ON source = relative
)
SELECT own.category_name, own.size AS business_count,
    first(relative ORDER BY other.size DESC, relative) AS family, count(*) AS family_size
FROM reached
JOIN sizes own USING (category_name)
JOIN sizes other ON other.category_name = relative
GROUP BY ALL
