SELECT business_id, category_name
FROM category_links
