-- The current row of each key among the stored versions.
SELECT * EXCLUDE (insert_seq)
FROM stored_flights
QUALIFY row_number() OVER (
    PARTITION BY icao24, time_position ORDER BY last_contact DESC, insert_seq DESC
) = 1
