SELECT count(*) AS in_air FROM $merged_flights WHERE NOT on_ground
