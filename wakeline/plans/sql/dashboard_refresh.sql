SELECT 'total_flights' AS panel, 1 AS place, '' AS label, total_flights::DOUBLE AS amount
FROM $total_flights
UNION ALL SELECT 'in_air_now', 1, '', in_air FROM $in_air_now
UNION ALL SELECT 'countries_represented', 1, '', countries FROM $countries_represented
UNION ALL SELECT 'avg_cruise_altitude', 1, '', avg_altitude FROM $avg_cruise_altitude
UNION ALL SELECT 'top_countries', place, origin_country, flights FROM $top_countries_15
UNION ALL SELECT 'live_feed', place, icao24, last_contact FROM $live_feed
UNION ALL
SELECT 'altitude_histogram', row_number() OVER (ORDER BY bucket_start)::INT,
    bucket_start::VARCHAR, flights
FROM $altitude_histogram
