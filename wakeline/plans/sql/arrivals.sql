-- Each event with its counting window and the newest event time that had arrived before it.
SELECT arrival_seq, icao24,
    coalesce(origin_country, 'Unknown') AS country,
    coalesce(last_contact, 0) AS event_time,
    floor(event_time / 60)::BIGINT * 60 AS window_start,
    max(event_time) OVER (
        ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_time
FROM flight_events
