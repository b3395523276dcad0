-- Each business with each distinct, untrimmed piece of its categories.
SELECT DISTINCT business_id, unnest(string_split(categories, ',')) AS category_name
FROM businesses
