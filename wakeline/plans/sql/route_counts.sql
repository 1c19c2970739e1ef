SELECT from_y, from_x, to_y, to_x,
    count(*) AS trips,
    count(DISTINCT icao24) AS aircraft,
    quantile_disc(seconds, 0.5) AS median_seconds
FROM $trips
GROUP BY ALL
