-- Each track point with the step that led to it.
SELECT *,
    lag(time_position) OVER track AS previous_time,
    lag(airborne) OVER track AS was_airborne,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
        + cos(radians(lag(latitude) OVER track)) * cos(radians(latitude))
        * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2)
    ))) AS distance_m
FROM $track_points
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
