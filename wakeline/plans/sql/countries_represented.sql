SELECT count(DISTINCT origin_country) AS countries FROM $merged_flights
