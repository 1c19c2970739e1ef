-- The events of aircraft, with their callsign in comparable form.
SELECT icao24, last_contact,
    nullif(translate(
        trim(callsign, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS name
FROM flight_events
WHERE icao24 IS NOT NULL
