-- Station hours with temperature, wind or rain, and the moment at which each stands.
SELECT station, fecha, hora, temperature, wind, rain,
       fecha + to_hours(substr(hora, 2)::INT) AS moment
FROM hourly_weather
WHERE coalesce(temperature, wind, rain) IS NOT NULL
