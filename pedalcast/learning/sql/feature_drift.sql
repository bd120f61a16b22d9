WITH sides AS (
    SELECT *, false AS is_new FROM study_accidents
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM build_feature_table
), numbers AS (
    SELECT is_new, feature, value
    FROM sides UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(temperature|wind|rain)')))
), cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM numbers
        WHERE NOT is_new AND isfinite(value)
        GROUP BY feature
    )
), bucketed AS (
    SELECT is_new, feature,
           if(isfinite(value), len([cut FOR cut IN coalesce(cuts, []) IF value - cut > 1e-9]), NULL)
               ::VARCHAR AS bucket
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT is_new, feature, bucket
    FROM sides UNPIVOT INCLUDE NULLS (
        bucket FOR feature IN (hora, tipo_accidente, distrito, sexo, estado_meteorologico,
                               positiva_alcohol, positiva_droga, tipo_persona)
    )
), shares AS (
    SELECT feature, study, new,
           study / nullif(sum(study) OVER (PARTITION BY feature), 0) AS study_share,
           new / nullif(sum(new) OVER (PARTITION BY feature), 0) AS new_share,
           if(study_share < 0.0001, 0.0001, study_share) AS p,
           if(new_share < 0.0001, 0.0001, new_share) AS q
    FROM (
        SELECT feature, count_if(NOT is_new) AS study, count_if(is_new) AS new
        FROM bucketed
        GROUP BY feature, bucket
    )
)
SELECT feature, count(*) AS buckets, sum(if(study = 0, new, 0))::BIGINT AS unseen_rows,
       sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY feature
