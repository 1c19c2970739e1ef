WITH flights AS (
    SELECT 'raw' AS basis, * EXCLUDE (insert_seq) FROM stored_flights
    UNION ALL SELECT 'merged', * FROM $merged_flights
), leaders AS (
    SELECT basis, origin_country AS top_country, count(*) AS top_country_flights
    FROM flights
    WHERE origin_country <> ''
    GROUP BY basis, origin_country
    QUALIFY row_number() OVER (PARTITION BY basis ORDER BY count(*) DESC, origin_country) = 1
)
SELECT basis,
    count(icao24) AS total_flights,
    count(*) FILTER (NOT on_ground) AS in_air,
    count(DISTINCT origin_country) AS countries,
    round_even(avg(baro_altitude) FILTER (NOT on_ground), 0) AS avg_altitude,
    top_country,
    top_country_flights
FROM (VALUES ('raw'), ('merged')) AS bases (basis)
LEFT JOIN flights USING (basis)
LEFT JOIN leaders USING (basis)
GROUP BY ALL
