WITH by_time AS (
    SELECT arrival_seq, icao24, rate AS arrival_rate,
        (baro_altitude - lag(baro_altitude) OVER contacts)
        / nullif(event_time - lag(event_time) OVER contacts, 0) AS time_rate
    FROM $rated_events
    WINDOW contacts AS (PARTITION BY icao24 ORDER BY event_time, arrival_seq)
)
SELECT *,
    CASE
        WHEN abs(arrival_rate) >= 6 AND abs(time_rate) >= 6 THEN 'both'
        WHEN abs(arrival_rate) >= 6 THEN 'arrival_only'
        WHEN abs(time_rate) >= 6 THEN 'time_only'
    END AS verdict
FROM by_time
WHERE verdict IS NOT NULL
