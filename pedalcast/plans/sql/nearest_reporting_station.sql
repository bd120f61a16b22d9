WITH candidates AS (
    SELECT num_expediente, s.station,
           sqrt((coordenada_x_utm - x) * (coordenada_x_utm - x)
                + (coordenada_y_utm - y) * (coordenada_y_utm - y)) AS distance,
           temperature,
           s.station != a.station AS fallback
    FROM chosen_rows a
    JOIN hourly_weather w USING (fecha, hora)
    JOIN load_stations s ON s.station = w.station
)
SELECT *
FROM candidates
WHERE distance IS NOT NULL AND temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY num_expediente ORDER BY distance, station) = 1
