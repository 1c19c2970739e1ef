SELECT * EXCLUDE (is_event)
FROM (
    SELECT *, false AS is_event FROM $merged_flights
    UNION ALL SELECT *, true FROM $flights_latest
)
QUALIFY row_number() OVER (
    PARTITION BY icao24, time_position ORDER BY last_contact DESC, is_event DESC
) = 1
