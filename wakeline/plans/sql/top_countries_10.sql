SELECT origin_country, count(*) AS flights,
    row_number() OVER (ORDER BY count(*) DESC, origin_country)::INT AS place
FROM $merged_flights
GROUP BY origin_country
QUALIFY place <= 10
