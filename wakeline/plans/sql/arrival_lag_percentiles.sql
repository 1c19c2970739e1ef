SELECT arrived // 3600 * 3600 AS hour_start,
    count(*) AS events,
    count(*) FILTER (age > 5) AS over_5s,
    quantile_disc(age, 0.5) AS p50,
    quantile_disc(age, 0.9) AS p90,
    quantile_disc(age, 0.99) AS p99,
    max(age) AS max_lag
FROM (
    SELECT epoch_us(arrived_at) // 1000000 AS arrived, arrived - last_contact AS age
    FROM flight_events
    WHERE last_contact IS NOT NULL
)
GROUP BY hour_start
