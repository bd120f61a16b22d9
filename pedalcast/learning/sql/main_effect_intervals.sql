WITH levels AS (
    SELECT modelo, factor, level, count(*) AS experiments,
           avg(mean_sn_ratio) AS mean, stddev_samp(mean_sn_ratio) AS between_experiments
    FROM main_effects
    GROUP BY ALL
), single_runs AS (
    SELECT modelo, factor, level, count(*) AS runs, stddev_samp(sn_ratio) AS between_runs
    FROM analyze_experiment UNPIVOT (level FOR factor IN (desbalanceo, categorica))
    GROUP BY ALL
), margins AS (
    SELECT *, if(experiments > 1, experiments, runs) AS n, nullif(n - 1, 0) AS d,
           coalesce(
               [12.7062, 4.3027, 3.1824, 2.7764, 2.5706, 2.4469, 2.3646, 2.3060, 2.2622, 2.2281][d],
               1.959964 + 2.372271 / d + 2.822499 / d ^ 2 + 2.555850 / d ^ 3 + 1.589534 / d ^ 4
           ) * coalesce(between_experiments, between_runs) / sqrt(n) AS margin
    FROM levels JOIN single_runs USING (modelo, factor, level)
)
SELECT modelo, factor, level, experiments, mean AS mean_sn_ratio,
       mean - margin AS low, mean + margin AS high
FROM margins
