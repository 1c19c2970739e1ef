SELECT spike.arrival_seq, spike.icao24, spike.baro_altitude,
    spike.rate AS rate_in, later.rate AS rate_out,
    (later.baro_altitude - earlier.baro_altitude) / (later.event_time - earlier.event_time)
        AS rate_without
FROM $rated_events AS spike
JOIN $rated_events AS earlier ON earlier.arrival_seq = spike.previous_seq
JOIN $rated_events AS later ON later.previous_seq = spike.arrival_seq
WHERE abs(rate_in) >= 6 AND abs(rate_out) >= 6 AND abs(rate_without) < 6
