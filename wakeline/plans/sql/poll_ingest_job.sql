SELECT poll_id, state_no, coalesce(icao24, '') AS msg_key,
    * EXCLUDE (poll_id, state_no, snapshot_time, squawk, fetched_at, is_state, is_well_typed)
FROM $poll_elements
WHERE state_no < 200
QUALIFY bool_and(is_state) OVER (PARTITION BY poll_id ORDER BY state_no)
