WITH periods AS (
    SELECT *, make_timestamp(last_contact * 1000000) AS heard_at,
        unnest([strftime(heard_at, '%Y-%m-%dT%H'), strftime(heard_at, '%Y-%m-%d'), 'all'])
            AS time_period
    FROM $flights_latest
), scopes AS (
    SELECT *, 'country' AS scope, origin_country AS country FROM periods
    UNION ALL SELECT *, 'world', '' FROM periods
)
SELECT time_period, scope, country,
    count(*) AS flights,
    count(*) FILTER (NOT on_ground) AS in_air,
    count(DISTINCT icao24) AS aircraft,
    avg(baro_altitude) FILTER (NOT on_ground) AS avg_altitude
FROM scopes
GROUP BY ALL
