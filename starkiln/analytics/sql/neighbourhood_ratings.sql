-- Pair by pair, where the job totals cells. The grid closes around the globe after 36000 columns.
WITH placed AS (
    SELECT business_id, rating, floor(latitude * 100)::BIGINT AS y, floor(longitude * 100)::BIGINT AS x
    FROM rated_businesses
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT b.business_id, b.rating, count(n.business_id) AS neighbours, count(n.rating) AS rated_neighbours,
    avg(n.rating) AS neighbour_rating
FROM placed b
LEFT JOIN placed n
    ON n.business_id <> b.business_id AND abs(n.y - b.y) <= 1 AND abs(n.x - b.x) % 36000 IN (0, 1, 35999)
GROUP BY ALL
