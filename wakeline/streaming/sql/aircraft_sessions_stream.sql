WITH silences AS (
    SELECT *,
        last_contact - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS silence
    FROM flight_events
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (silence > 1800) OVER (PARTITION BY icao24 ORDER BY last_contact)
            AS session_no
    FROM silences
)
SELECT icao24,
    min(last_contact) AS first_contact,
    max(last_contact) AS last_contact,
    count(*) AS events,
    max(baro_altitude) AS max_altitude
FROM numbered
GROUP BY icao24, session_no
