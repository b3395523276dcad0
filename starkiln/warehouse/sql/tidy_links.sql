-- Each business with each of its trimmed, non-empty category names.
SELECT DISTINCT business_id, trim(category_name, ' ') AS category_name
FROM category_links
WHERE trim(category_name, ' ') <> ''
