SELECT business_id, review_count AS declared_reviews, count(review_id) AS found_reviews,
    review_count - found_reviews AS review_gap,
    b.stars AS declared_stars,
    floor(avg(r.stars) * 2 + 0.5) / 2 AS found_stars,
    b.stars = found_stars AS stars_agree
FROM businesses b
LEFT JOIN current_reviews r USING (business_id)
GROUP BY business_id, review_count, b.stars
