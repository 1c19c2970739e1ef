WITH RECURSIVE ground AS (
    SELECT *, floor(128 * latitude)::INT AS y, floor(128 * longitude)::INT AS x
    FROM flight_events
    WHERE on_ground AND abs(latitude) <= 90 AND abs(longitude) <= 180
), busy AS (
    SELECT y, x FROM ground GROUP BY y, x HAVING count(*) >= 3
), connected (y, x, other) AS (
    SELECT y, x, [y, x] FROM busy
    UNION
    SELECT busy.y, busy.x, other
    FROM connected
    JOIN busy ON abs(busy.y - connected.y) <= 1 AND abs(busy.x - connected.x) <= 1
)
SELECT airfield[1] AS cell_y, airfield[2] AS cell_x,
    count(DISTINCT (y, x)) AS cells,
    count(*) AS events,
    count(DISTINCT icao24) AS aircraft,
    avg(latitude) AS latitude,
    avg(longitude) AS longitude
FROM ground
JOIN (SELECT y, x, min(other) AS airfield FROM connected GROUP BY y, x) USING (y, x)
GROUP BY airfield
