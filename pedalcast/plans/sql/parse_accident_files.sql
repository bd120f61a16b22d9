WITH texts AS (
    SELECT *,
           try_strptime(cell['fecha'], '%d/%m/%Y')::DATE AS day,
           replace(replace(cell['coordenada_x_utm'], '.', ''), ',', '.') AS x,
           replace(replace(cell['coordenada_y_utm'], '.', ''), ',', '.') AS y
    FROM named_cells
    WHERE starts_with(file_name, 'accidents/')
)
SELECT file_name, line_no,
       cell['num_expediente'] AS num_expediente,
       CASE WHEN regexp_full_match(cell['fecha'], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND year(day) >= 1 THEN day END AS fecha,
       'H' || substr(cell['hora'], 1, 2) AS hora,
       cell['localizacion'] AS localizacion,
       cell['numero'] AS numero,
       cell['cod_distrito'] AS cod_distrito,
       cell['distrito'] AS distrito,
       cell['tipo_accidente'] AS tipo_accidente,
       cell['estado_meteorologico'] AS estado_meteorologico,
       cell['tipo_vehiculo'] AS tipo_vehiculo,
       cell['tipo_persona'] AS tipo_persona,
       cell['rango_edad'] AS rango_edad,
       cell['sexo'] AS sexo,
       cell['cod_lesividad'] AS cod_lesividad,
       coalesce(cell['lesividad'], cell['tipo_lesividad']) AS lesividad,
       CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN x::DOUBLE END AS coordenada_x_utm,
       CASE WHEN regexp_full_match(y, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN y::DOUBLE END AS coordenada_y_utm,
       cell['positiva_alcohol'] AS positiva_alcohol,
       cell['positiva_droga'] AS positiva_droga,
       CASE WHEN regexp_full_match(cell['cod_lesividad'], '0*[34]') THEN 1 ELSE 0 END
           AS accidente_grave
FROM texts
