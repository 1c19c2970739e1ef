SELECT icao24,
    count(*) AS active_minutes,
    count(*) FILTER (names > 1) AS contested_minutes,
    max(names) AS max_callsigns,
    min(minute_start) FILTER (names > 1) AS first_contested
FROM (
    SELECT icao24, floor(last_contact / 60)::BIGINT * 60 AS minute_start, count(DISTINCT name) AS names
    FROM $named_events
    WHERE last_contact IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
)
GROUP BY icao24
HAVING contested_minutes > 0
