-- Every feed line with its status, and its JSON document if it is one complete object.
SELECT *,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
        WHEN document IS NULL THEN 'malformed'
        WHEN coalesce(document ->> 'business_id', '') = '' THEN 'no_id'
        WHEN json_type(document, 'latitude') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            OR json_type(document, 'longitude') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            OR json_type(document, 'stars') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            OR json_type(document, 'review_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR json_type(document, 'is_open') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR try_cast(document ->> 'review_count' AS HUGEINT) > 9223372036854775807
            OR try_cast(document ->> 'is_open' AS HUGEINT) > 9223372036854775807 THEN 'bad_number'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS document
    FROM business_feed
)
