SELECT * EXCLUDE (appended_at, msg_value, reason)
FROM $checked_messages
WHERE reason IS NULL
