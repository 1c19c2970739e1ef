SELECT icao24,
    count(*) AS rated,
    count(*) - count(vertical_rate) AS unreported,
    avg(abs(vertical_rate - rate)) AS mean_abs_error,
    count(*) FILTER (abs(rate) >= 6 AND abs(vertical_rate) < 6) AS missed_alerts,
    count(*) FILTER (abs(rate) < 6 AND abs(vertical_rate) >= 6) AS false_alerts
FROM $rated_events
WHERE rate IS NOT NULL
GROUP BY icao24
