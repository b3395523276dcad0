SELECT business_id, name, city, state, stars, review_count, is_open, hours.Saturday AS saturday,
    NULL::BIGINT AS source_line_id, 'kept' AS outcome
FROM businesses
ANTI JOIN latest_lines USING (business_id)
UNION ALL
SELECT business_id, document ->> 'name', document ->> 'city', document ->> 'state', (document ->> 'stars')::DOUBLE,
    (document ->> 'review_count')::BIGINT, (document ->> 'is_open')::BIGINT, document ->> '$.hours.Saturday',
    line_id, if(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted')
FROM latest_lines
