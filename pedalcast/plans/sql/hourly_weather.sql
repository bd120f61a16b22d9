SELECT station, fecha, hora,
       avg(value) FILTER (magnitud = 81) AS wind,
       avg(value) FILTER (magnitud = 82) AS wind_direction,
       avg(value) FILTER (magnitud = 83) AS temperature,
       avg(value) FILTER (magnitud = 86) AS humidity,
       avg(value) FILTER (magnitud = 87) AS pressure,
       avg(value) FILTER (magnitud = 88) AS radiation,
       avg(value) FILTER (magnitud = 89) AS rain,
       count(*) AS readings
FROM weather_readings
WHERE magnitud IN (81, 82, 83, 86, 87, 88, 89)
GROUP BY ALL
