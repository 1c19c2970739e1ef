WITH reports AS (
    SELECT icao24, time_position, ceil(time_position / 60)::BIGINT * 60 AS at_time, baro_altitude,
        radians(latitude) AS phi, radians(longitude) AS lam,
        velocity * cos(radians(true_track)) AS north, velocity * sin(radians(true_track)) AS east,
        if(abs(vertical_rate) <= 30, vertical_rate, 0) AS climb
    FROM $track_points
    WHERE airborne AND baro_altitude IS NOT NULL
        AND velocity BETWEEN 0 AND 400 AND true_track BETWEEN 0 AND 360
    QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24, at_time)
), courses AS (
    SELECT icao24, at_time, climb, at_time - time_position AS age,
        baro_altitude + climb * age AS altitude,
        [
            -north * sin(phi) * cos(lam) - east * sin(lam),
            -north * sin(phi) * sin(lam) + east * cos(lam),
            north * cos(phi)
        ] AS speed,
        [cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)] AS unit,
        [6371000 * unit[i] + speed[i] * age FOR i IN [1, 2, 3]] AS place
    FROM reports
), pairs AS (
    SELECT at_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
        [b.place[i] - a.place[i] FOR i IN [1, 2, 3]] AS gap,
        [b.speed[i] - a.speed[i] FOR i IN [1, 2, 3]] AS drift,
        b.altitude - a.altitude AS height, b.climb - a.climb AS rise
    FROM courses AS a
    JOIN courses AS b USING (at_time)
    WHERE a.icao24 < b.icao24
), approaches AS (
    -- Sideways and in height: when the two are closest, and how long before and after too close.
    SELECT *, list_dot_product(drift, drift) AS pace,
        if(pace > 1e-18, -list_dot_product(gap, drift) / pace, 0) AS passing,
        9260 ** 2 - list_sum([(gap[i] + drift[i] * passing) ** 2 FOR i IN [1, 2, 3]]) AS depth,
        sqrt(greatest(depth, 0) / greatest(pace, 1e-18)) AS beside,
        if(abs(rise) > 1e-9, -height / rise, 0) AS level,
        greatest(300 - 1e-6 - abs(height + rise * level), 0) / greatest(abs(rise), 1e-18) AS near
    FROM pairs
)
SELECT at_time, icao24_a, icao24_b, greatest(passing - beside, level - near) AS seconds_ahead,
    sqrt(list_dot_product(gap, gap)) AS distance_m
FROM approaches
WHERE seconds_ahead > 0 AND seconds_ahead <= 60
    AND seconds_ahead < least(passing + beside, level + near)
