WITH quartiles AS (
    SELECT feature, accidente_grave, count(*) AS n,
           quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM weather_values
    GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM weather_values JOIN quartiles USING (feature, accidente_grave)
)
SELECT feature, accidente_grave, n, q1, median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY feature, accidente_grave, n, q1, median, q3
