WITH delivered AS (
    SELECT station, magnitud,
           count(DISTINCT (fecha, hora)) AS hours, min(fecha) AS first_day, max(fecha) AS last_day
    FROM weather_readings
    GROUP BY ALL
)
SELECT station, magnitud,
       station IN (SELECT codigo_corto FROM stations) AS registered,
       declared_sensors.station IS NOT NULL AS declared,
       coalesce(hours, 0) AS hours,
       first_day, last_day
FROM declared_sensors FULL JOIN delivered USING (station, magnitud)
