SELECT origin_country,
    count(*) AS flights,
    count(*) FILTER (NOT on_ground) AS in_air,
    avg(baro_altitude) FILTER (NOT on_ground) AS avg_altitude
FROM $flights_latest
GROUP BY origin_country
