SELECT merged.*, versions
FROM $merged_flights AS merged
JOIN (SELECT icao24, time_position, count(*) AS versions FROM stored_flights GROUP BY ALL)
    USING (icao24, time_position)
