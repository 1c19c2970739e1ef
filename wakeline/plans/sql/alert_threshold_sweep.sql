SELECT threshold::INT AS threshold,
    count(*) FILTER (rate > 0) AS climbing,
    count(*) FILTER (rate < 0) AS descending,
    count(DISTINCT icao24) AS aircraft
FROM generate_series(2, 20, 2) AS thresholds (threshold)
LEFT JOIN $rated_events ON abs(rate) >= threshold
GROUP BY threshold
