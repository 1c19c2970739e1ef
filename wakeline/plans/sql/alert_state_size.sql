WITH heard AS (
    SELECT DISTINCT icao24, (epoch_us(arrived_at) + 59999999) // 60000000 * 60 AS heard_by
    FROM flight_events
    WHERE icao24 IS NOT NULL
), live AS (
    SELECT heard_by + age AS at_time, count(DISTINCT icao24) AS live_aircraft
    FROM (SELECT *, unnest(range(0, 1800, 60)) AS age FROM heard)
    GROUP BY at_time
)
SELECT *, (SELECT count(DISTINCT icao24) FROM heard WHERE heard_by <= at_time) AS seen_aircraft
FROM live
