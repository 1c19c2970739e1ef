-- Moves between the places of two consecutive ground reports.
SELECT icao24, time_position AS reached,
    floor(2 * latitude)::INT AS to_y,
    floor(2 * longitude)::INT AS to_x,
    lag(to_y) OVER reports AS from_y,
    lag(to_x) OVER reports AS from_x,
    time_position - lag(time_position) OVER reports AS seconds
FROM flight_events
WHERE on_ground AND icao24 IS NOT NULL AND time_position IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
WINDOW reports AS (PARTITION BY icao24 ORDER BY time_position, arrival_seq)
QUALIFY seconds >= 300 AND (from_y <> to_y OR from_x <> to_x)
