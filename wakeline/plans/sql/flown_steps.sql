-- Each track point with its "next" one, if that follows within a minute at 400 m/s or less.
SELECT *, next.time_position - time_position AS step,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(next.latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(next.latitude))
        * pow(sin(radians(next.longitude - longitude) / 2), 2)
    ))) AS metres
FROM (
    SELECT *, lead(point) OVER (PARTITION BY icao24 ORDER BY time_position) AS next
    FROM $track_points AS point
)
WHERE step <= 60 AND metres <= 400 * step
