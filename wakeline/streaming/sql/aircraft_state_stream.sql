SELECT icao24,
    count(*) AS events,
    max(age[1]) AS last_contact,
    arg_max(callsign, age) AS callsign,
    arg_max(latitude, age) FILTER (longitude IS NOT NULL) AS latitude,
    arg_max(longitude, age) FILTER (latitude IS NOT NULL) AS longitude,
    arg_max(baro_altitude, age) AS baro_altitude,
    arg_max(on_ground, age) AS on_ground
FROM (SELECT *, [coalesce(last_contact, 0), arrival_seq] AS age FROM flight_events)
WHERE icao24 IS NOT NULL
GROUP BY icao24
