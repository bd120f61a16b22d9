-- The log's successful runs with numeric settings and their signal-to-noise ratio.
SELECT run_id, experiment_id, started_at, modelo, desbalanceo, categorica,
       try_cast(reg_param AS DOUBLE) AS reg_param,
       try_cast(elastic_net_param AS DOUBLE) AS elastic_net_param,
       try_cast(regexp_extract(max_depth, '^\s*[+-]?[0-9]+\s*$') AS INT) AS max_depth,
       try_cast(regexp_extract(max_iter, '^\s*[+-]?[0-9]+\s*$') AS INT) AS max_iter,
       sn_ratio
FROM experiment_runs JOIN run_sn_ratios USING (run_id, experiment_id)
