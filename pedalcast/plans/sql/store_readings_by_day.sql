SELECT fecha, magnitud,
       count(*) AS readings,
       count(DISTINCT station) AS stations,
       min(value) AS lowest,
       max(value) AS highest
FROM weather_readings
GROUP BY ALL
