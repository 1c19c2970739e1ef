SELECT cells_per_degree,
    floor(cells_per_degree * latitude)::INT AS cell_y,
    floor(cells_per_degree * longitude)::INT AS cell_x,
    count(*) AS points,
    count(DISTINCT icao24) AS aircraft,
    avg(baro_altitude) AS avg_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM $track_points WHERE airborne)
GROUP BY ALL
