WITH kinds AS (
    SELECT coalesce(origin_country, 'Unknown') AS country,
        CASE
            WHEN row_number() OVER copies > 1 THEN 'repeat'
            WHEN row_number() OVER versions = 1 THEN 'new_key'
            WHEN coalesce(last_contact, 0) = max(coalesce(last_contact, 0)) OVER versions
                THEN 'replaces'
            ELSE 'outdated'
        END AS kind
    FROM flight_events
    WHERE icao24 IS NOT NULL
    WINDOW
        versions AS (PARTITION BY icao24, coalesce(time_position, 0) ORDER BY arrival_seq),
        copies AS (
            PARTITION BY icao24, callsign, origin_country, time_position, last_contact, longitude,
                latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate
            ORDER BY arrival_seq
        )
)
SELECT country, kind, count(*) AS events FROM kinds GROUP BY ALL
