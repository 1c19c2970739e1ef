SELECT epoch_us(appended_at) // 3600000000 * 3600 AS hour_start,
    CASE
        WHEN msg_key IS NULL THEN 'missing'
        WHEN msg_key = encode(coalesce(icao24, '')) THEN 'ok'
        ELSE 'wrong'
    END AS status,
    count(*) AS messages, count(DISTINCT icao24) AS aircraft, min(msg_offset) AS first_offset
FROM $checked_messages
JOIN topic_messages USING (msg_offset, appended_at)
WHERE reason IS NULL
GROUP BY ALL
