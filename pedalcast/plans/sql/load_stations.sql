SELECT codigo,
       codigo_corto AS station,
       CASE WHEN regexp_full_match(x_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN x_text::DOUBLE END AS x,
       CASE WHEN regexp_full_match(y_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN y_text::DOUBLE END AS y
FROM (
    SELECT *,
           replace(trim(coordenada_x_etrs89, E' \t\n\x0b\f\r'), ',', '.') AS x_text,
           replace(trim(coordenada_y_etrs89, E' \t\n\x0b\f\r'), ',', '.') AS y_text
    FROM stations
)
