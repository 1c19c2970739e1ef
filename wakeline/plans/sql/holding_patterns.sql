WITH turns AS (
    SELECT icao24, time_position, row_number() OVER track AS point_no,
        CASE WHEN time_position - lag(time_position) OVER track <= 60
            THEN (floor(true_track) - floor(lag(true_track) OVER track) + 540) % 360 - 180
            ELSE 0 END AS turn
    FROM $track_points
    WHERE airborne AND true_track BETWEEN 0 AND 360
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
), circling AS (
    FROM turns
    QUALIFY abs(sum(turn) OVER (
        PARTITION BY icao24 ORDER BY time_position RANGE BETWEEN 299 PRECEDING AND CURRENT ROW
    )) >= 360
), islands AS (
    SELECT *, point_no - row_number() OVER (PARTITION BY icao24 ORDER BY point_no) AS island
    FROM circling
)
SELECT icao24, min(time_position) AS start_time, max(time_position) AS end_time, count(*) AS points
FROM islands
GROUP BY icao24, island
