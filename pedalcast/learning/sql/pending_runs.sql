WITH design AS (
    SELECT row_number() OVER (ORDER BY a, b, c)::INT AS run_no,
           printf('run_%s_B%d_C%d', modelo, b, c) AS run_name,
           modelo, desbalanceo, categorica
    FROM (VALUES (1, 'LR'), (2, 'GBT')) models(a, modelo),
         (VALUES (1, 'Weights'), (2, 'RUS'), (3, 'ROS')) balancings(b, desbalanceo),
         (VALUES (1, 'Drop'), (2, 'OHE')) handlings(c, categorica)
)
SELECT experiment_id, design.*, count(run_id) AS attempts
FROM (SELECT DISTINCT experiment_id FROM experiment_runs) CROSS JOIN design
LEFT JOIN experiment_runs USING (experiment_id, modelo, desbalanceo, categorica)
LEFT JOIN run_sn_ratios USING (experiment_id, run_id)
GROUP BY ALL
HAVING count(sn_ratio) = 0
