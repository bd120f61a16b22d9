WITH nearest AS (
    SELECT coordenada_x_utm, coordenada_y_utm, station, distance
    FROM accident_station_pairs
    WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coordenada_x_utm, coordenada_y_utm ORDER BY distance, station
    ) = 1
)
SELECT num_expediente, fecha, hora, accidente_grave, station, distance
FROM load_accidents LEFT JOIN nearest USING (coordenada_x_utm, coordenada_y_utm)
