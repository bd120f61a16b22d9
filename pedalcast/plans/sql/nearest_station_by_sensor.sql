SELECT num_expediente, magnitud, station, distance
FROM accident_station_pairs JOIN declared_sensors USING (station)
WHERE magnitud IN (81, 83, 89) AND distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY num_expediente, magnitud ORDER BY distance, station) = 1
