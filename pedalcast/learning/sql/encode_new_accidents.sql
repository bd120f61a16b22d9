WITH new_values AS (
    SELECT num_expediente, feature, category
    FROM build_feature_table
    UNPIVOT (category FOR feature IN (tipo_accidente, distrito, sexo, estado_meteorologico))
), numbered AS (
    SELECT *,
           coalesce(category_no,
                    (SELECT count(*) FROM category_index i WHERE i.feature = v.feature))::INT AS number
    FROM new_values v LEFT JOIN category_index USING (feature, category)
)
SELECT num_expediente,
       max(number) FILTER (feature = 'tipo_accidente') AS tipo_accidente_no,
       max(number) FILTER (feature = 'distrito') AS distrito_no,
       max(number) FILTER (feature = 'sexo') AS sexo_no,
       max(number) FILTER (feature = 'estado_meteorologico') AS estado_meteorologico_no,
       (count(*) - count(category_no))::INT AS unseen
FROM numbered
GROUP BY num_expediente
