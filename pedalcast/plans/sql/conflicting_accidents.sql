SELECT num_expediente,
       count(*) AS person_rows,
       count(DISTINCT fecha) AS dates,
       count(DISTINCT hora) AS hours,
       count(DISTINCT (coordenada_x_utm, coordenada_y_utm))
           FILTER (coordenada_x_utm IS NOT NULL AND coordenada_y_utm IS NOT NULL) AS places,
       count(DISTINCT layout) = 2 AS in_both_layouts
FROM accident_rows
GROUP BY num_expediente
HAVING greatest(dates, hours, places) > 1
