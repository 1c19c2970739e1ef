SELECT row_number() OVER (ORDER BY last_contact DESC, icao24, time_position DESC)::INT AS place,
    icao24, callsign, origin_country, baro_altitude, velocity, vertical_rate, on_ground,
    last_contact
FROM $merged_flights
WHERE callsign IS NOT NULL
QUALIFY place <= 50
