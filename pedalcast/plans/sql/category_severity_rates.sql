SELECT feature, category,
       count(*) AS accidents,
       count(*) FILTER (accidente_grave = 1) AS severe,
       severe / accidents AS severe_share
FROM study_accidents UNPIVOT INCLUDE NULLS (
    category FOR feature IN (hora, tipo_accidente, distrito, sexo, estado_meteorologico,
                             positiva_alcohol, positiva_droga, tipo_persona)
)
GROUP BY feature, category
