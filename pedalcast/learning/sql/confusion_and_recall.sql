SELECT experiment_id, modelo,
       count(*) FILTER (accidente_grave = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (accidente_grave = 0 AND score > 0.5) AS fp,
       count(*) FILTER (accidente_grave = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (accidente_grave = 1 AND score > 0.5) AS tp,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM model_scores
WHERE isfinite(score)
GROUP BY experiment_id, modelo
