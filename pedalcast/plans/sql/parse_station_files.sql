SELECT file_name, line_no,
       try_cast(regexp_extract(cell['codigo'], '^[0-9]+$') AS BIGINT) AS codigo,
       try_cast(regexp_extract(cell['codigo_corto'], '^[0-9]+$') AS BIGINT) AS station,
       cell['estacion'] AS station_name,
       cell['direccion'] AS direccion,
       cell['longitud_etrs89'] AS longitud_etrs89,
       cell['latitud_etrs89'] AS latitud_etrs89,
       try_cast(regexp_extract(replace(cell['coordenada_x_etrs89'], ',', '.'),
                               '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS x,
       try_cast(regexp_extract(replace(cell['coordenada_y_etrs89'], ',', '.'),
                               '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS y,
       [name[-3:-2]::INT
        FOR name IN ['vv (81)', 'dv (82)', 't (83)', 'hr (86)', 'pb (87)', 'rs (88)', 'p (89)']
        IF cell[name] IN ('X', 'x')] AS magnitudes
FROM named_cells
WHERE starts_with(file_name, 'stations/')
