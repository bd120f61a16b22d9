SELECT *,
       lag(temperature, 1, 0) OVER series AS temperature_lag1,
       lag(wind, 1, 0) OVER series AS wind_lag1,
       lag(rain, 1, 0) OVER series AS rain_lag1,
       lag(temperature, 2, 0) OVER series AS temperature_lag2,
       lag(wind, 2, 0) OVER series AS wind_lag2,
       lag(rain, 2, 0) OVER series AS rain_lag2
FROM (
    SELECT station, fecha, hora, coalesce(COLUMNS(['temperature', 'wind', 'rain']), 0)
    FROM measured_hours
)
WINDOW series AS (PARTITION BY station ORDER BY fecha, hora)
