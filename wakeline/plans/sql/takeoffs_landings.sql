WITH changes AS (
    FROM flight_events
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND on_ground IS NOT NULL
    WINDOW contacts AS (PARTITION BY icao24 ORDER BY last_contact, arrival_seq)
    QUALIFY on_ground <> lag(on_ground) OVER contacts
        AND last_contact - lag(last_contact) OVER contacts BETWEEN 1 AND 60
)
SELECT arrival_seq, icao24, callsign, if(on_ground, 'landing', 'takeoff') AS movement,
    last_contact, latitude, longitude,
    CASE WHEN NOT on_ground AND lag(on_ground) OVER movements
        THEN last_contact - lag(last_contact) OVER movements END AS ground_seconds
FROM changes
WINDOW movements AS (PARTITION BY icao24 ORDER BY last_contact, arrival_seq)
