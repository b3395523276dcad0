-- The main fields of each business as its latest good line has them, or as in the snapshot if it has none.
SELECT business_id, name, review_count, stars, categories
FROM businesses
ANTI JOIN latest_lines USING (business_id)
UNION ALL
SELECT business_id, document ->> 'name', (document ->> 'review_count')::BIGINT, (document ->> 'stars')::DOUBLE,
    document ->> 'categories'
FROM latest_lines
