SELECT weekend, sum(units + 500) // (1000 * count(units)) / 10 AS average_rating
FROM (VALUES ('Ouvert', true, true), ('Fermé', false, false), ('Samedi Seulement', true, false))
    weekends (weekend, on_saturday, on_sunday)
LEFT JOIN rated_businesses
    ON on_saturday = (hours.Saturday IS NOT NULL) AND on_sunday = (hours.Sunday IS NOT NULL)
GROUP BY ALL
