-- All 24 cells of every sheet. value is null unless the cell is a valid reading.
WITH cells AS (
    SELECT estacion AS station,
           magnitud,
           CASE WHEN ano BETWEEN 1 AND 9999 THEN try(make_date(ano, mes, dia)) END AS fecha,
           received_at,
           unnest(range(1, 25)) AS hour,
           replace(trim(unnest([*COLUMNS('^h[0-9]{2}$')]), E' \t\n\x0b\f\r'), ',', '.') AS text,
           coalesce(trim(unnest([*COLUMNS('^v[0-9]{2}$')]), E' \t\n\x0b\f\r') = 'V', false) AS approved
    FROM weather_sheets
)
SELECT * EXCLUDE (text),
       printf('H%02d', hour) AS hora,
       CASE WHEN approved AND regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN text::DOUBLE END AS value
FROM cells
