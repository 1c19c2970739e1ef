-- The newest position report of each aircraft and position time.
SELECT *, on_ground IS NOT TRUE AS airborne
FROM flight_events
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (
    PARTITION BY icao24, time_position ORDER BY coalesce(last_contact, 0) DESC, arrival_seq DESC
) = 1
