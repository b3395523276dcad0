SELECT line_id, status, listing ->> 'business_id' AS business_id, listing ->> 'name' AS name,
    listing ->> 'state' AS state, (listing ->> 'stars')::DOUBLE AS stars,
    (listing ->> 'review_count')::BIGINT AS review_count, listing ->> 'categories' AS categories,
    listing ->> '$.attributes.WiFi' AS wifi, listing ->> '$.hours.Saturday' AS saturday
FROM (SELECT line_id, status, if(status = 'ok', document, NULL) AS listing FROM feed_lines)
