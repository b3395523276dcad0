SELECT stars, per_mille, count(*) AS text_count,
    list_sort(list(length(text)))[(count(*) * per_mille + 999) // 1000]::INTEGER AS approx_length
FROM (SELECT stars, text, unnest([500, 900, 990, 999]) AS per_mille FROM current_reviews WHERE text IS NOT NULL)
GROUP BY stars, per_mille
