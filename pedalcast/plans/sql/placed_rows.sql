-- Each accident's pairs of row and station, numbered from the most preferred.
SELECT * REPLACE (coalesce(distance, 'inf'::DOUBLE) AS distance),
       row_number() OVER (
           PARTITION BY num_expediente
           ORDER BY distance, accidente_grave DESC, station, fecha, hora, tipo_accidente, distrito,
                    sexo, estado_meteorologico, positiva_alcohol, positiva_droga, tipo_persona,
                    coordenada_x_utm, coordenada_y_utm
       ) AS preference
FROM accident_station_pairs
