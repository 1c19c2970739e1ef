WITH silences AS (
    SELECT *,
        lead(time_position) OVER (PARTITION BY icao24 ORDER BY time_position) - time_position
            AS silence,
        CASE WHEN silence BETWEEN 61 AND 1800 THEN silence END AS gap
    FROM $track_points
)
SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x,
    count(gap) AS gaps, sum(gap)::BIGINT AS gap_seconds, max(gap) AS longest_gap, count(*) AS points
FROM silences
WHERE airborne
GROUP BY cell_y, cell_x
HAVING gaps > 0
