-- The flights table as the event history gives it.
SELECT * EXCLUDE (arrival_seq, arrived_at)
FROM (
    SELECT * REPLACE (
        coalesce(origin_country, '') AS origin_country,
        coalesce(time_position, 0) AS time_position,
        coalesce(last_contact, 0) AS last_contact,
        coalesce(on_ground, false) AS on_ground
    )
    FROM flight_events
    WHERE icao24 IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY icao24, time_position ORDER BY last_contact DESC, arrival_seq DESC
) = 1
