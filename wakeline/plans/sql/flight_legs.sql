WITH numbered AS (
    SELECT *,
        coalesce(was_airborne AND time_position - previous_time <= 1800, false) AS continues,
        count(*) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY time_position) AS leg
    FROM $track_steps
    WHERE airborne
)
SELECT icao24,
    min(time_position) AS start_time,
    max(time_position) AS end_time,
    count(*) AS points,
    sum(distance_m) FILTER (continues) / 1000 AS distance_km,
    max(baro_altitude) AS max_altitude
FROM numbered
GROUP BY icao24, leg
HAVING count(*) >= 2
