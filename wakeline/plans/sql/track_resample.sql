WITH points AS $track_points,
steps AS (
    SELECT *,
        lead(time_position) OVER track - time_position AS seconds,
        lead(latitude) OVER track - latitude AS north,
        (lead(longitude) OVER track - longitude + 540) % 360 - 180 AS east,
        lead(baro_altitude) OVER track - baro_altitude AS up
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
    QUALIFY seconds <= 120
)
SELECT icao24, time_position AS at_time, latitude, longitude, baro_altitude, false AS interpolated
FROM points
WHERE time_position % 30 = 0
UNION ALL
SELECT icao24, time_position + elapsed,
    latitude + north * elapsed / seconds,
    (longitude + east * elapsed / seconds + 540) % 360 - 180,
    baro_altitude + up * elapsed / seconds,
    true
FROM (SELECT *, unnest(range(1, seconds)) AS elapsed FROM steps)
WHERE (time_position + elapsed) % 30 = 0
