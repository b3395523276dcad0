SELECT category_name, (sum(count(*)) OVER (PARTITION BY category_name))::BIGINT AS checkin_count,
    isodow(visited_at)::INTEGER AS peak_weekday, hour(visited_at)::INTEGER AS peak_hour, count(*) AS peak_checkins
FROM visits
JOIN tidy_links USING (business_id)
GROUP BY category_name, peak_weekday, peak_hour
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY peak_checkins DESC, peak_weekday, peak_hour) = 1
