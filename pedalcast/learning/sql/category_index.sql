SELECT feature, category,
       count(*) AS accidents,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
           AS category_no
FROM study_accidents
UNPIVOT (category FOR feature IN (tipo_accidente, distrito, sexo, estado_meteorologico))
GROUP BY feature, category
