SELECT floor(baro_altitude / 250)::BIGINT * 250 AS bucket_start,
    bucket_start + 250 AS bucket_end,
    count(*) AS flights
FROM $merged_flights
WHERE NOT on_ground AND baro_altitude > 0
GROUP BY bucket_start
