WITH files AS (
    SELECT file_name, [lower(name) FOR name IN first(header)] AS written, count(*) - 1 AS data_lines
    FROM judged_lines
    WHERE starts_with(file_name, 'accidents/')
    GROUP BY file_name
), renamed AS (
    SELECT *,
           [CASE name WHEN 'tipo_lesividad' THEN 'lesividad'
                      WHEN 'estado_meteorológico' THEN 'estado_meteorologico'
                      ELSE name END FOR name IN written] AS all_names
    FROM files
), compared AS (
    SELECT *,
           list_filter(all_names, lambda name, place: list_position(all_names, name) = place) AS names,
           ['num_expediente', 'fecha', 'hora', 'localizacion', 'numero', 'cod_distrito', 'distrito',
            'tipo_accidente', 'estado_meteorologico', 'tipo_vehiculo', 'tipo_persona', 'rango_edad',
            'sexo', 'cod_lesividad', 'lesividad', 'coordenada_x_utm', 'coordenada_y_utm',
            'positiva_alcohol', 'positiva_droga'] AS expected
    FROM renamed
)
SELECT file_name,
       CASE WHEN 'lesividad' IN written THEN 'new'
            WHEN 'tipo_lesividad' IN written THEN 'old'
            ELSE 'unknown' END AS layout,
       [name FOR name IN expected IF name NOT IN names] AS missing_columns,
       [name FOR name IN names IF name NOT IN expected] AS extra_columns,
       [name FOR name IN names IF name IN expected]
           != [name FOR name IN expected IF name IN names] AS reordered,
       data_lines
FROM compared
