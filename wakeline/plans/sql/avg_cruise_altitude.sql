SELECT round_even(avg(baro_altitude), 0) AS avg_altitude FROM $merged_flights WHERE NOT on_ground
