SELECT modelo, desbalanceo, categorica,
       count(DISTINCT experiment_id) AS experiments,
       count(*) FILTER (champion) AS wins,
       wins / experiments AS win_rate,
       max(sn_ratio) AS best_sn_ratio
FROM analyze_experiment
GROUP BY modelo, desbalanceo, categorica
