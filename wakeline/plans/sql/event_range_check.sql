SELECT *
FROM (
    SELECT arrival_seq, unnest([
        CASE WHEN regexp_full_match(icao24, '[0-9a-f]{6}') IS NOT TRUE THEN 'address' END,
        CASE WHEN last_contact IS NULL THEN 'no_contact_time' END,
        CASE WHEN time_position > last_contact THEN 'position_after_contact' END,
        CASE WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude' END,
        CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude' END,
        CASE WHEN true_track NOT BETWEEN 0 AND 360 THEN 'true_track' END,
        CASE WHEN velocity < 0 THEN 'velocity' END
    ]) AS rule
    FROM flight_events
)
WHERE rule IS NOT NULL
