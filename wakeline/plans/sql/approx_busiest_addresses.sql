SELECT epoch_us(arrived_at) // 3600000000 * 3600 AS hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, icao24)::INT AS place,
    icao24,
    count(*) AS events,
    sum(count(*)) OVER (PARTITION BY hour_start)::BIGINT AS hour_events
FROM flight_events
WHERE icao24 IS NOT NULL
GROUP BY hour_start, icao24
QUALIFY place <= 10
