SELECT count(*) AS accidents,
       count(*) FILTER (accidente_grave = 0) AS mild,
       count(*) FILTER (accidente_grave = 1) AS severe,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature
FROM study_accidents
