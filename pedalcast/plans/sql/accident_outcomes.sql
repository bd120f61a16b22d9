SELECT num_expediente,
       min(fecha) AS fecha,
       count(*) AS person_rows,
       count(*) FILTER (accidente_grave = 1) AS severe_rows,
       max(accidente_grave) AS accidente_grave,
       count(DISTINCT accidente_grave) = 2 AS mixed
FROM load_accidents
GROUP BY num_expediente
