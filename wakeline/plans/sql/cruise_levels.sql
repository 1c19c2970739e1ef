SELECT 10 * floor(baro_altitude / 304.8 + 0.5)::BIGINT AS flight_level,
    if(true_track < 180 OR true_track = 360, 'east', 'west') AS heading,
    sum(step)::BIGINT AS seconds, count(DISTINCT icao24) AS aircraft
FROM $flown_steps
WHERE airborne AND baro_altitude > 0 AND true_track BETWEEN 0 AND 360
    AND abs(next.baro_altitude - baro_altitude) < step
GROUP BY ALL
