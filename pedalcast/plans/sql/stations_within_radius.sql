SELECT *, row_number() OVER (PARTITION BY num_expediente ORDER BY distance, station)::INT AS place
FROM (
    SELECT num_expediente, station, min(distance) AS distance
    FROM accident_station_pairs
    WHERE distance <= 1000
    GROUP BY ALL
)
