WITH counted AS (
    SELECT DISTINCT experiment_id, modelo, score AS threshold,
           count(*) FILTER (accidente_grave = 1) OVER falling AS tp,
           count(*) FILTER (accidente_grave = 0) OVER falling AS fp,
           sum(accidente_grave) OVER (PARTITION BY experiment_id, modelo) AS severe
    FROM model_scores
    WHERE isfinite(score)
    WINDOW falling AS (PARTITION BY experiment_id, modelo ORDER BY score DESC)
)
SELECT * EXCLUDE (severe),
       tp / (tp + fp) AS precision,
       coalesce(tp / nullif(severe, 0), 0) AS recall
FROM counted
