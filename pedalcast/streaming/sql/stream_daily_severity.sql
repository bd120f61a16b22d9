SELECT fecha,
       coalesce(distrito, 'Desconocido') AS distrito,
       count(DISTINCT num_expediente) AS accidents,
       count(DISTINCT num_expediente) FILTER (accidente_grave = 1) AS severe
FROM load_accidents
WHERE num_expediente IS NOT NULL AND fecha IS NOT NULL
GROUP BY 1, 2
