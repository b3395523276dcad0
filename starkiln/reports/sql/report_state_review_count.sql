SELECT avg(review_count) AS average_review_count
FROM businesses
WHERE state = 'VQ'
