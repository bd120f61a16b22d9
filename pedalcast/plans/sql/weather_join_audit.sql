WITH counts AS (
    SELECT (SELECT count(*) FROM load_accidents) AS person_rows,
           count(*) AS accidents,
           count(*) FILTER (isinf(distance)) AS unplaced,
           count(load_weather.station) AS matched,
           count(*) - count(load_weather.station) AS unmatched,
           (SELECT count(*) FROM build_feature_table) AS feature_rows
    FROM nearest_station LEFT JOIN load_weather USING (station, fecha, hora)
)
SELECT *, feature_rows - "matched" AS duplicated, feature_rows != accidents AS warning
FROM counts
