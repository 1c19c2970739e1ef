-- The numbers pass through text, so that it is their shortest decimal form that gets rounded.
SELECT arrival_seq, icao24, if(rate > 0, 'CLIMBING', 'DESCENDING') AS direction, rate,
    direction || ' icao24=' || icao24 || ' callsign=' || coalesce(callsign, '?')
    || ' rate=' || round(rate::VARCHAR::DECIMAL(38, 20), 1)
    || ' m/s alt=' || if(signbit(baro_altitude), '-', '')
    || round(abs(baro_altitude)::VARCHAR::DECIMAL(38, 20), 0) || ' m' AS message
FROM $rated_events
WHERE abs(rate) >= 6 AND silence_us < 1800000000
