SELECT num_expediente,
       accidente_grave::DOUBLE AS label,
       CASE WHEN count(DISTINCT accidente_grave) OVER () = 1 THEN 1
            ELSE count(*) OVER () / (2 * count(*) OVER (PARTITION BY accidente_grave))
       END AS class_weight
FROM study_accidents
