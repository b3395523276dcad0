SELECT count(*) AS business_count
FROM businesses
WHERE state = 'VQ'
