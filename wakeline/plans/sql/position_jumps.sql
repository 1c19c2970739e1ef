SELECT icao24, time_position, previous_time, distance_m,
    distance_m / (time_position - previous_time) AS speed
FROM $track_steps
WHERE speed > 400
