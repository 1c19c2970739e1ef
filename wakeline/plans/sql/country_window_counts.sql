SELECT floor(coalesce(last_contact, 0) / 60)::BIGINT * 60 AS window_start,
    window_start + 60 AS window_end,
    coalesce(origin_country, 'Unknown') AS country,
    count(*) AS events,
    count(DISTINCT icao24) AS aircraft,
    'country=' || country || ' count=' || count(*) AS message
FROM flight_events
GROUP BY window_start, country
