WITH blocks AS (
    SELECT list(category ORDER BY category_no) FILTER (feature = 'tipo_accidente') AS kinds,
           list(category ORDER BY category_no) FILTER (feature = 'distrito') AS districts,
           list(category ORDER BY category_no) FILTER (feature = 'sexo') AS sexes,
           list(category ORDER BY category_no) FILTER (feature = 'estado_meteorologico') AS skies
    FROM category_index
)
SELECT num_expediente,
       accidente_grave::DOUBLE AS label,
       list_concat(
           [temperature, wind, rain],
           [(known IS NOT DISTINCT FROM tipo_accidente)::DOUBLE FOR known IN kinds],
           [(known IS NOT DISTINCT FROM distrito)::DOUBLE FOR known IN districts],
           [(known IS NOT DISTINCT FROM sexo)::DOUBLE FOR known IN sexes],
           [(known IS NOT DISTINCT FROM estado_meteorologico)::DOUBLE FOR known IN skies]
       ) AS features
FROM study_accidents, blocks
WHERE isfinite(temperature) AND isfinite(wind) AND isfinite(rain)
