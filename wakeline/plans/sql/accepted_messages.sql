-- The topic's events that have an address, as the flights table stores them.
SELECT * EXCLUDE (msg_value, reason) REPLACE (
    coalesce(origin_country, '') AS origin_country,
    coalesce(time_position, 0) AS time_position,
    coalesce(last_contact, 0) AS last_contact,
    coalesce(on_ground, false) AS on_ground
)
FROM $checked_messages
WHERE reason IS NULL AND icao24 IS NOT NULL
