SELECT * EXCLUDE (event_time), newest_time - event_time AS seconds_behind
FROM $arrivals
WHERE newest_time >= window_start + 65
