WITH objects AS (
    SELECT line_id, exported_at, '' AS prefix, document AS object FROM feed_lines
    UNION ALL SELECT line_id, exported_at, 'attributes.', document -> 'attributes' FROM feed_lines
    UNION ALL SELECT line_id, exported_at, 'hours.', document -> 'hours' FROM feed_lines
)
SELECT prefix || member.key AS field_path,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(DISTINCT line_id) AS line_count,
    min(exported_at) AS first_seen
FROM objects, json_each(object) member
WHERE json_type(object) = 'OBJECT'
GROUP BY ALL
