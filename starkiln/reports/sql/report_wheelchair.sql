SELECT round(avg(stars) FILTER (wheelchair_accessible)) AS avg_rating_accessible,
    round(avg(stars) FILTER (NOT wheelchair_accessible)) AS avg_rating_non_accessible
FROM businesses
JOIN dim_accessibility USING (business_id)
