WITH compared AS (
    SELECT msg_offset, doc,
        ['icao24', 'callsign', 'origin_country', 'time_position', 'last_contact', 'longitude',
         'latitude', 'baro_altitude', 'on_ground', 'velocity', 'true_track', 'vertical_rate'
        ] AS expected,
        coalesce(list_distinct(json_keys(doc)), expected) AS found,
        list_sort([name FOR name IN expected IF NOT list_contains(found, name)]) AS missing,
        list_sort([name FOR name IN found IF NOT list_contains(expected, name)]) AS extra
    FROM $message_objects
)
SELECT
    CASE WHEN doc IS NULL THEN 'malformed' WHEN len(missing || extra) = 0 THEN 'ok'
        ELSE 'mismatch' END AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_keys,
    coalesce(array_to_string(extra, ','), '') AS extra_keys,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM compared
GROUP BY ALL
