WITH flights AS $merged_flights,
cutoff AS (SELECT floor(max(time_position) / 3600)::BIGINT * 3600 - 3600 FROM flights)
SELECT *, 1::BIGINT AS stands_for
FROM flights
WHERE time_position >= (FROM cutoff)
UNION ALL
SELECT *, count(*) OVER same_minute
FROM flights
WHERE time_position < (FROM cutoff)
WINDOW same_minute AS (PARTITION BY icao24, floor(time_position / 60)::BIGINT)
QUALIFY time_position = max(time_position) OVER same_minute
