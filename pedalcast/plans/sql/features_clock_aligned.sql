WITH numbered AS (
    SELECT *, try_cast(regexp_extract(hora, '^H([0-9]{1,2})', 1) AS INT) AS hour
    FROM nearest_station
), aligned AS (
    SELECT num_expediente, station,
           CASE WHEN hour = 0 THEN fecha - 1 ELSE fecha END AS fecha,
           printf('H%02d', CASE WHEN hour = 0 THEN 24 ELSE hour END) AS hora
    FROM numbered
    WHERE isfinite(distance) AND hour <= 24
)
SELECT a.num_expediente, o.accidente_grave, w.*
FROM aligned a
JOIN weather_clock_lags w USING (station, fecha, hora)
JOIN accident_outcomes o ON o.num_expediente IS NOT DISTINCT FROM a.num_expediente
