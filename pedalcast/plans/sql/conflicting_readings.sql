SELECT station, magnitud, fecha, hora,
       count(*) AS readings,
       count(DISTINCT value) AS distinct_values,
       min(value) AS lowest,
       max(value) AS highest
FROM weather_readings
GROUP BY ALL
HAVING min(value) < max(value)
