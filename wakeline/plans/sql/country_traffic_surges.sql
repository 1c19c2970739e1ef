WITH counts AS (
    SELECT floor(last_contact / 60)::BIGINT * 60 AS window_start,
        coalesce(origin_country, 'Unknown') AS country,
        count(*) AS events
    FROM flight_events
    WHERE last_contact IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, sum(past.events) / 15 AS baseline, now.events / baseline AS ratio
FROM counts AS now
JOIN counts AS past
    ON past.country = now.country AND now.window_start - past.window_start BETWEEN 60 AND 900
GROUP BY now.window_start, now.country, now.events
HAVING now.events >= 10 AND now.events >= 2 * baseline
