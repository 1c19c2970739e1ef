SELECT msg_offset, reason, coalesce(octet_length(msg_value), 0) AS value_bytes
FROM $checked_messages
WHERE reason IS NOT NULL
