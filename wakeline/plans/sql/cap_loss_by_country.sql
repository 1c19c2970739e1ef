SELECT coalesce(origin_country, 'Unknown') AS country,
    count(*) AS states,
    count(*) FILTER (state_no < 200) AS states_kept,
    count(DISTINCT icao24) AS aircraft,
    aircraft - count(DISTINCT icao24) FILTER (state_no < 200) AS aircraft_never_kept
FROM $flatten_poll_states
GROUP BY country
