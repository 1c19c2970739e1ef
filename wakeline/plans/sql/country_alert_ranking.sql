SELECT floor(coalesce(last_contact, 0) / 3600)::BIGINT * 3600 AS hour_start,
    coalesce(origin_country, 'Unknown') AS country,
    count(*) AS events,
    count(alerting) AS alerts,
    count(DISTINCT alerting) AS alerting_aircraft,
    count(alerting) / count(*) AS alert_share,
    rank() OVER (PARTITION BY hour_start ORDER BY count(alerting) DESC)::INT AS place
FROM flight_events
LEFT JOIN (SELECT arrival_seq, icao24 AS alerting FROM $climb_descent_alerts) USING (arrival_seq)
GROUP BY hour_start, country
