SELECT file_name, line_no,
       try_cast(regexp_extract(cell['estacion'], '^[0-9]+$') AS BIGINT) AS station,
       try_cast(regexp_extract(cell['magnitud'], '^[0-9]+$') AS INT) AS magnitud,
       try_cast(regexp_extract(cell['ano'], '^[0-9]+$') AS INT) AS ano,
       try_cast(regexp_extract(cell['mes'], '^[0-9]+$') AS INT) AS mes,
       try_cast(regexp_extract(cell['dia'], '^[0-9]+$') AS INT) AS dia,
       [try_cast(regexp_extract(replace(cell[printf('h%02d', hour)], ',', '.'),
                               '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
        FOR hour IN range(1, 25)] AS hour_values,
       [cell[printf('v%02d', hour)] FOR hour IN range(1, 25)] AS hour_flags
FROM named_cells
WHERE starts_with(file_name, 'weather/')
