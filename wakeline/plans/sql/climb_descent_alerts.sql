SELECT arrival_seq, icao24, callsign, last_contact, baro_altitude,
    if(rate > 0, 'CLIMBING', 'DESCENDING') AS direction, rate
FROM $rated_events
WHERE abs(rate) >= 6
