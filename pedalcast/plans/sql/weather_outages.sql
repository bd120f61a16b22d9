WITH moments AS (
    SELECT DISTINCT station, magnitud, fecha + to_hours(substr(hora, 2)::INT) AS moment
    FROM weather_readings
), steps AS (
    SELECT *, lag(moment) OVER (PARTITION BY station, magnitud ORDER BY moment) AS earlier
    FROM moments
)
SELECT station, magnitud,
       earlier + to_hours(1) AS first_missing,
       moment - to_hours(1) AS last_missing,
       date_diff('hour', earlier, moment) - 1 AS hours
FROM steps
WHERE date_diff('hour', earlier, moment) > 1
