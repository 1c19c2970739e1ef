WITH positions AS (
    SELECT *, floor(time_position / 10)::BIGINT * 10 AS slot
    FROM $track_points
    WHERE airborne AND baro_altitude IS NOT NULL
    QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24, slot)
), pairs AS (
    SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, slot,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) AS distance_m
    FROM positions AS a
    JOIN positions AS b USING (slot)
    WHERE a.icao24 < b.icao24 AND abs(a.baro_altitude - b.baro_altitude) < 300
)
SELECT icao24_a, icao24_b, count(*) AS slots, min(slot) AS first_slot, max(slot) AS last_slot,
    min(distance_m) AS min_distance_m
FROM pairs
WHERE distance_m < 9260
GROUP BY ALL
