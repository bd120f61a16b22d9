WITH missing_cells AS (
    SELECT layout, field,
           count(*) AS total,
           count(*) FILTER (cell IS NULL OR cell = 'NULL') AS missing
    FROM accident_cells UNPIVOT INCLUDE NULLS (
        cell FOR field IN (fecha, hora, coordenada_x_utm, coordenada_y_utm, cod_lesividad)
    )
    GROUP BY ALL
), usable_cells AS (
    UNPIVOT (
        SELECT layout,
               count(fecha) AS fecha,
               count(*) FILTER (regexp_full_match(hora, 'H(0[1-9]|1[0-9]|2[0-4])')) AS hora,
               count(coordenada_x_utm) AS coordenada_x_utm,
               count(coordenada_y_utm) AS coordenada_y_utm,
               count(*) FILTER (regexp_full_match(cod_lesividad, '[0-9]+')) AS cod_lesividad
        FROM (VALUES ('old'), ('new')) layouts(layout) LEFT JOIN accident_rows USING (layout)
        GROUP BY layout
    ) ON COLUMNS(* EXCLUDE (layout)) INTO NAME field VALUE usable
)
SELECT layout, field,
       coalesce(total, 0) AS total,
       coalesce(missing, 0) AS missing,
       usable,
       coalesce(total - missing - usable, 0) AS unusable
FROM usable_cells LEFT JOIN missing_cells USING (layout, field)
