SELECT * EXCLUDE (started_at),
       row_number() OVER (
           PARTITION BY experiment_id, modelo
           ORDER BY round(sn_ratio, 9) DESC, started_at DESC, run_id
       )::INT AS place,
       place = 1 AS champion
FROM successful_runs
WHERE modelo IN ('LR', 'GBT')
