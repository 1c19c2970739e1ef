WITH RECURSIVE routes AS $route_counts,
places AS (
    SELECT from_y AS cell_y, from_x AS cell_x FROM routes UNION SELECT to_y, to_x FROM routes
), hub AS (
    SELECT from_y, from_x FROM routes GROUP BY ALL ORDER BY sum(trips) DESC, from_y, from_x LIMIT 1
), walks (cell_y, cell_x, hops) AS (
    SELECT *, 0 FROM hub
    UNION
    SELECT to_y, to_x, hops + 1
    FROM walks
    JOIN routes ON from_y = cell_y AND from_x = cell_x
    WHERE hops < (SELECT count(*) FROM places)
)
SELECT cell_y, cell_x, min(hops) AS hops
FROM places
LEFT JOIN walks USING (cell_y, cell_x)
GROUP BY ALL
