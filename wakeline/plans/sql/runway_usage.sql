WITH movements AS (
    SELECT *, if(on_ground, next.true_track, true_track) AS course
    FROM $flown_steps
    WHERE on_ground <> next.on_ground AND course BETWEEN 0 AND 360
        AND coalesce(if(on_ground, velocity, next.velocity), metres / step) <= 100
), counted AS (
    SELECT floor(2 * latitude)::INT AS cell_y, floor(2 * longitude)::INT AS cell_x,
        if(course < 5, 36, floor((course + 5) / 10))::INT AS runway,
        count(*) FILTER (on_ground) AS takeoffs, count(*) FILTER (NOT on_ground) AS landings
    FROM movements
    GROUP BY ALL
)
SELECT *,
    (takeoffs + landings) / sum(takeoffs + landings) OVER (PARTITION BY cell_y, cell_x) AS share
FROM counted
