SELECT DISTINCT category_name
FROM category_links
