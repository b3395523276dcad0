WITH merged AS (
    SELECT * FROM category_links ANTI JOIN latest_lines USING (business_id)
    UNION
    SELECT business_id, unnest(string_split(document ->> 'categories', ',')) FROM latest_lines
)
SELECT *, 'kept' AS outcome FROM (FROM merged INTERSECT FROM category_links)
UNION ALL SELECT *, 'added' FROM (FROM merged EXCEPT FROM category_links)
UNION ALL SELECT *, 'removed' FROM (FROM category_links EXCEPT FROM merged)
