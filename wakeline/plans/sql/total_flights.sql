SELECT count(*) AS total_flights FROM $merged_flights
