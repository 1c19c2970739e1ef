SELECT arrival_seq, icao24, callsign, latitude, longitude, baro_altitude,
    epoch_us(arrived_at) // 1000000 + 300 AS lost_at
FROM flight_events
QUALIFY icao24 IS NOT NULL AND on_ground IS NOT TRUE
    AND epoch_us(coalesce(
        lead(arrived_at) OVER (PARTITION BY icao24 ORDER BY arrival_seq), max(arrived_at) OVER ()
    )) - epoch_us(arrived_at) >= 300000000
