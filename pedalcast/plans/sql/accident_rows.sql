-- Typed and labelled accident rows, with their layout and time of arrival.
WITH texts AS (
    SELECT *,
           try_strptime(fecha, '%d/%m/%Y')::DATE AS day,
           replace(replace(coordenada_x_utm, '.', ''), ',', '.') AS x,
           replace(replace(coordenada_y_utm, '.', ''), ',', '.') AS y
    FROM accident_cells
)
SELECT * EXCLUDE (day, x, y) REPLACE (
           CASE WHEN regexp_full_match(fecha, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(day) >= 1
                THEN day END AS fecha,
           'H' || substr(hora, 1, 2) AS hora,
           CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN x::DOUBLE END AS coordenada_x_utm,
           CASE WHEN regexp_full_match(y, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN y::DOUBLE END AS coordenada_y_utm
       ),
       CASE WHEN regexp_full_match(cod_lesividad, '0*[34]') THEN 1 ELSE 0 END AS accidente_grave
FROM texts
