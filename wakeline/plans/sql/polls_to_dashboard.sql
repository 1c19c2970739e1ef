WITH flights AS (
    SELECT coalesce(origin_country, '') AS country, on_ground IS NOT TRUE AS airborne, baro_altitude
    FROM $poll_ingest_job
    SEMI JOIN (FROM $poll_elements WHERE is_well_typed) USING (poll_id, state_no)
    WHERE icao24 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY icao24, coalesce(time_position, 0)
        ORDER BY coalesce(last_contact, 0) DESC, poll_id DESC, state_no DESC
    ) = 1
)
SELECT 'total_flights' AS panel, '' AS label, count(*)::DOUBLE AS amount FROM flights
UNION ALL SELECT 'in_air_now', '', count(*) FROM flights WHERE airborne
UNION ALL SELECT 'countries_represented', '', count(DISTINCT country) FROM flights
UNION ALL
SELECT 'avg_cruise_altitude', '', round_even(avg(baro_altitude), 0) FROM flights WHERE airborne
UNION ALL (
    SELECT 'top_countries', country, count(*)
    FROM flights
    WHERE country <> ''
    GROUP BY country
    ORDER BY count(*) DESC, country
    LIMIT 15
)
