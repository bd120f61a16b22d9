SELECT n.*, 'inserted' AS change
FROM build_feature_table n
ANTI JOIN earlier_features o ON n.num_expediente IS NOT DISTINCT FROM o.num_expediente
UNION ALL
SELECT o.*, 'deleted'
FROM earlier_features o
ANTI JOIN build_feature_table n ON n.num_expediente IS NOT DISTINCT FROM o.num_expediente
UNION ALL
SELECT n.*, 'updated'
FROM build_feature_table n
JOIN earlier_features o ON n.num_expediente IS NOT DISTINCT FROM o.num_expediente
WHERE greatest(
    abs(n.temperature - o.temperature), abs(n.wind - o.wind), abs(n.rain - o.rain),
    abs(n.temperature_lag1 - o.temperature_lag1), abs(n.temperature_lag2 - o.temperature_lag2),
    abs(n.wind_lag1 - o.wind_lag1), abs(n.wind_lag2 - o.wind_lag2),
    abs(n.rain_lag1 - o.rain_lag1), abs(n.rain_lag2 - o.rain_lag2)
) > 1e-9
   OR (n.accidente_grave, n.hora, n.tipo_accidente, n.distrito, n.sexo, n.estado_meteorologico,
       n.positiva_alcohol, n.positiva_droga, n.tipo_persona)
   != (o.accidente_grave, o.hora, o.tipo_accidente, o.distrito, o.sexo, o.estado_meteorologico,
       o.positiva_alcohol, o.positiva_droga, o.tipo_persona)
