-- Each message with its event fields, and the reason if it is not an event.
SELECT msg_offset, appended_at, msg_value,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'unparsable'
        WHEN NOT (
            list_has_all(['NULL', 'VARCHAR'], json_type(doc, ['icao24', 'callsign', 'origin_country']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, ['time_position', 'last_contact']))
            AND list_has_all(['NULL', 'BOOLEAN'], json_type(doc, ['on_ground']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, [
                'longitude', 'latitude', 'baro_altitude', 'velocity', 'true_track', 'vertical_rate'
            ]))
        ) THEN 'wrong_type'
    END AS reason,
    unnest(json_transform(doc, '{
        "icao24": "VARCHAR", "callsign": "VARCHAR", "origin_country": "VARCHAR",
        "time_position": "BIGINT", "last_contact": "BIGINT", "longitude": "DOUBLE",
        "latitude": "DOUBLE", "baro_altitude": "DOUBLE", "on_ground": "BOOLEAN",
        "velocity": "DOUBLE", "true_track": "DOUBLE", "vertical_rate": "DOUBLE"
    }'))
FROM $message_objects
