SELECT icao24, squawk,
    count(DISTINCT poll_id) AS polls,
    min(epoch_us(fetched_at)) // 1000000 AS first_seen,
    max(epoch_us(fetched_at)) // 1000000 AS last_seen,
    last(callsign ORDER BY poll_id, state_no) AS callsign
FROM $poll_elements
WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
GROUP BY ALL
