WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY icao24 ORDER BY arrival_seq)
        - row_number() OVER (PARTITION BY icao24, direction ORDER BY arrival_seq) AS island
    FROM (
        SELECT *,
            CASE WHEN rate >= 6 THEN 'CLIMBING' WHEN rate <= -6 THEN 'DESCENDING' END AS direction
        FROM $rated_events
        WHERE rate IS NOT NULL
    )
)
SELECT min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq, icao24, direction,
    arg_min(event_time, arrival_seq) AS start_time,
    arg_max(event_time, arrival_seq) AS end_time,
    count(*) AS alerts,
    arg_max(rate, abs(rate)) AS peak_rate
FROM islands
WHERE direction IS NOT NULL
GROUP BY icao24, direction, island
