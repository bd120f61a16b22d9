WITH lost AS (
    SELECT DISTINCT *,
           [pow(CASE WHEN m > 0 THEN m ELSE 1e-9 END, -2) FOR m IN fold_metrics IF isfinite(m)]
               AS losses
    FROM run_backups ANTI JOIN experiment_runs USING (experiment_id)
)
SELECT run_id, experiment_id, 'log' AS origin, modelo, desbalanceo, categorica,
       reg_param, elastic_net_param, max_depth, max_iter, sn_ratio
FROM successful_runs
UNION ALL
SELECT run_id, experiment_id, 'backup', modelo, desbalanceo, categorica,
       best_params.*, -10 * log10(list_avg(losses))
FROM lost
WHERE status = 'SUCCESS' AND len(losses) > 0
