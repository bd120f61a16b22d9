SELECT n.*, CASE WHEN o.station IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM load_weather n LEFT JOIN earlier_weather o USING (station, fecha, hora)
WHERE o.station IS NULL OR greatest(
    abs(n.temperature - o.temperature), abs(n.wind - o.wind), abs(n.rain - o.rain),
    abs(n.temperature_lag1 - o.temperature_lag1), abs(n.temperature_lag2 - o.temperature_lag2),
    abs(n.wind_lag1 - o.wind_lag1), abs(n.wind_lag2 - o.wind_lag2),
    abs(n.rain_lag1 - o.rain_lag1), abs(n.rain_lag2 - o.rain_lag2)
) > 1e-9
