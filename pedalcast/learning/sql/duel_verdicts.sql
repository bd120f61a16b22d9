WITH areas AS (
    SELECT experiment_id,
           coalesce(max(a.auc_pr) FILTER (modelo = 'LR'), 0) AS lr_auc_pr,
           coalesce(max(a.auc_pr) FILTER (modelo = 'GBT'), 0) AS gbt_auc_pr,
           CASE WHEN gbt_auc_pr - lr_auc_pr > 1e-9 THEN 'GBT'
                WHEN lr_auc_pr > 0 THEN 'LR'
                ELSE 'N/A' END AS winner
    FROM (SELECT DISTINCT experiment_id FROM model_scores) LEFT JOIN auc_pr a USING (experiment_id)
    GROUP BY experiment_id
)
SELECT areas.*, coalesce(sn_ratio, 0) AS sn_ratio
FROM areas
LEFT JOIN analyze_experiment run
    ON run.experiment_id = areas.experiment_id AND modelo = winner AND champion
