WITH states AS (
    SELECT *
    FROM (
        SELECT *, floor(last_contact / 60)::BIGINT * 60 + unnest(range(0, 360, 60)) AS at_time
        FROM flight_events
        WHERE icao24 IS NOT NULL
    )
    WHERE last_contact > at_time - 300 AND last_contact <= at_time
    QUALIFY row_number() OVER (
        PARTITION BY icao24, at_time ORDER BY last_contact DESC, arrival_seq DESC
    ) = 1
)
SELECT at_time, coalesce(origin_country, 'Unknown') AS country,
    count(*) AS aircraft,
    count(*) FILTER (on_ground IS NOT TRUE) AS in_air,
    avg(baro_altitude) FILTER (on_ground IS NOT TRUE) AS avg_altitude
FROM states
GROUP BY ALL
