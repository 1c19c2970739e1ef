SELECT delay_seconds,
    count(arrival_seq) AS late_events,
    count(arrival_seq) / (SELECT nullif(count(*), 0) FROM flight_events) AS late_share,
    count(DISTINCT (window_start, country)) FILTER (arrival_seq IS NOT NULL) AS windows_affected
FROM unnest([0, 5, 15, 30, 60, 120, 300]) AS delays (delay_seconds)
LEFT JOIN $arrivals ON newest_time - window_start - 60 >= delay_seconds
GROUP BY delay_seconds
