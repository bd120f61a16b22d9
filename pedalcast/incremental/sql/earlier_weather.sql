-- Hourly weather with lags, from the sheets received before the default cutoff.
SELECT *,
       lag(temperature, 1, 0) OVER series AS temperature_lag1,
       lag(wind, 1, 0) OVER series AS wind_lag1,
       lag(rain, 1, 0) OVER series AS rain_lag1,
       lag(temperature, 2, 0) OVER series AS temperature_lag2,
       lag(wind, 2, 0) OVER series AS wind_lag2,
       lag(rain, 2, 0) OVER series AS rain_lag2
FROM (
    SELECT station, fecha, hora,
           coalesce(avg(value) FILTER (magnitud = 83), 0) AS temperature,
           coalesce(avg(value) FILTER (magnitud = 81), 0) AS wind,
           coalesce(avg(value) FILTER (magnitud = 89), 0) AS rain
    FROM sheet_cells
    WHERE received_at < '2024-01-25' AND magnitud IN (81, 83, 89)
      AND station IS NOT NULL AND fecha IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY station ORDER BY fecha, hora)
