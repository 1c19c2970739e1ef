WITH reports AS (
    FROM flight_events
    WHERE on_ground IS NOT TRUE AND abs(latitude) <= 90 AND abs(longitude) <= 180
), shifted AS (
    SELECT *, time_position + unnest(range(-5, 6)) AS other_time FROM reports
)
SELECT a.arrival_seq AS seq_a, b.arrival_seq AS seq_b, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_m
FROM shifted AS a
JOIN reports AS b ON b.time_position = a.other_time
WHERE a.arrival_seq < b.arrival_seq AND a.icao24 <> b.icao24
    AND abs(epoch_us(b.arrived_at) - epoch_us(a.arrived_at)) <= 30000000
    AND abs(a.baro_altitude - b.baro_altitude) < 300
    AND distance_m < 9260
