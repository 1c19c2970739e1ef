-- Each aircraft's events, compared with the one that arrived directly before.
SELECT *, CASE WHEN delta_seconds > 0 THEN climbed / delta_seconds END AS rate
FROM (
    SELECT *,
        coalesce(last_contact, 0) AS event_time,
        lag(arrival_seq) OVER arrivals AS previous_seq,
        event_time - lag(event_time) OVER arrivals AS delta_seconds,
        baro_altitude - lag(baro_altitude) OVER arrivals AS climbed,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER arrivals AS silence_us
    FROM flight_events
    WHERE icao24 IS NOT NULL
    WINDOW arrivals AS (PARTITION BY icao24 ORDER BY arrival_seq)
)
