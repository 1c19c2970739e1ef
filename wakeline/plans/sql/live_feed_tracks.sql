SELECT icao24, time_position,
    row_number() OVER (PARTITION BY icao24 ORDER BY time_position) AS point_no,
    callsign, longitude, latitude, baro_altitude, on_ground
FROM $merged_flights
WHERE icao24 IN (SELECT icao24 FROM $live_feed)
