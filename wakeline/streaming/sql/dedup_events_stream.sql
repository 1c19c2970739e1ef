SELECT DISTINCT * EXCLUDE (arrival_seq, arrived_at) FROM flight_events
