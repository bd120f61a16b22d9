SELECT station,
       count(*) AS hours,
       count(*) - count(temperature) AS filled_temperature,
       count(*) - count(wind) AS filled_wind,
       count(*) - count(rain) AS filled_rain,
       count(*) FILTER (age1 > 1) AS stale_lag1,
       count(*) FILTER (age2 > 2) AS stale_lag2
FROM (
    SELECT *,
           date_diff('hour', lag(moment, 1) OVER series, moment) AS age1,
           date_diff('hour', lag(moment, 2) OVER series, moment) AS age2
    FROM measured_hours
    WINDOW series AS (PARTITION BY station ORDER BY moment)
)
GROUP BY station
