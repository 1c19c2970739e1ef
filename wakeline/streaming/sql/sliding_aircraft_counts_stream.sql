SELECT window_start, coalesce(origin_country, 'Unknown') AS country,
    count(DISTINCT icao24) AS aircraft
FROM (
    SELECT *, floor(last_contact / 60)::BIGINT * 60 - unnest(range(0, 300, 60)) AS window_start
    FROM flight_events
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
)
GROUP BY ALL
