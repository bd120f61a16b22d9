-- Every accident row with every station. distance is null if a coordinate is missing.
SELECT a.*, s.station,
       sqrt((coordenada_x_utm - x) * (coordenada_x_utm - x)
            + (coordenada_y_utm - y) * (coordenada_y_utm - y)) AS distance
FROM accident_rows a CROSS JOIN load_stations s
