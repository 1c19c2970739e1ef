SELECT icao24, time_position, count(*) AS contacts,
    max(last_contact) - min(last_contact) AS seconds,
    max(baro_altitude) - min(baro_altitude) AS altitude_span
FROM flight_events
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND last_contact IS NOT NULL
GROUP BY ALL
HAVING seconds >= 30
