-- The topic's events with their vertical rate, where the previous event is still remembered.
SELECT *,
    CASE WHEN last_contact > lag(last_contact) OVER arrivals
        AND epoch_us(appended_at) - lag(epoch_us(appended_at)) OVER arrivals < 1800000000
    THEN (baro_altitude - lag(baro_altitude) OVER arrivals)
        / (last_contact - lag(last_contact) OVER arrivals)
    END AS rate
FROM $accepted_messages
WINDOW arrivals AS (PARTITION BY icao24 ORDER BY msg_offset)
