WITH placed AS (
    SELECT icao24, floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x,
        floor(time_position / 3600)::BIGINT * 3600 AS hour_start, floor(time_position / 60)::BIGINT * 60 AS minute,
        count(DISTINCT icao24) OVER (PARTITION BY cell_y, cell_x, minute) AS present
    FROM $track_points
    WHERE airborne
)
SELECT cell_y, cell_x, hour_start, count(DISTINCT icao24) AS aircraft,
    count(DISTINCT (icao24, minute)) AS aircraft_minutes, max(present) AS peak_aircraft,
    first(minute ORDER BY present DESC, minute) AS peak_minute
FROM placed
GROUP BY ALL
