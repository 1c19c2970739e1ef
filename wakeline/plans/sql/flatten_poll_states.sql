SELECT * EXCLUDE (squawk, fetched_at, is_state, is_well_typed)
FROM $poll_elements
WHERE is_state
