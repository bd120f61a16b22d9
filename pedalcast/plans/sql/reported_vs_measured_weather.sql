SELECT coalesce(estado_meteorologico, 'Desconocido') AS estado_meteorologico,
       count(*) AS accidents,
       count(rain) AS rain_measured,
       count(*) FILTER (rain > 1e-9) AS wet,
       count(*) FILTER (rain > 1e-9) / nullif(count(rain), 0) AS wet_share,
       avg(temperature) AS mean_temperature
FROM chosen_rows JOIN measured_hours USING (station, fecha, hora)
GROUP BY 1
