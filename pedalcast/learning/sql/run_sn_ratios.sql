WITH metrics AS (
    SELECT run_id, experiment_id, CASE WHEN metric > 0 THEN metric ELSE 1e-9 END AS m
    FROM (SELECT *, unnest(fold_metrics) AS metric FROM experiment_runs)
    WHERE status = 'SUCCESS' AND isfinite(metric)
)
SELECT run_id, experiment_id,
       count(*)::INT AS folds,
       avg(m) AS mean_auc_pr,
       -10 * log10(avg(1 / (m * m))) AS sn_ratio,
       20 * log10(avg(m)) AS sn_of_mean
FROM metrics
GROUP BY ALL
