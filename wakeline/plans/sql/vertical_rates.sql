SELECT arrival_seq, icao24, previous_seq, delta_seconds, rate FROM $rated_events
