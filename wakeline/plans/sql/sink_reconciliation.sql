SELECT floor(time_position / 3600)::BIGINT * 3600 AS hour_start,
    CASE
        WHEN held.icao24 IS NULL THEN 'stream_only'
        WHEN sent.icao24 IS NULL THEN 'table_only'
        WHEN held.last_contact < sent.last_contact THEN 'table_behind'
        WHEN held.last_contact > sent.last_contact THEN 'table_ahead'
        WHEN held IS NOT DISTINCT FROM sent THEN 'equal'
        ELSE 'different'
    END AS status,
    count(*) AS row_keys,
    count(DISTINCT icao24) AS aircraft
FROM $flights_latest AS sent
FULL JOIN $merged_flights AS held USING (icao24, time_position)
GROUP BY ALL
