SELECT station, fecha, hora, temperature, wind, rain, count(*) AS readings
FROM load_weather JOIN weather_readings USING (station, fecha, hora)
WHERE magnitud IN (81, 83, 89)
GROUP BY ALL
