WITH elements AS (
    SELECT num_expediente, label, unnest(features) AS value, generate_subscripts(features, 1) AS place
    FROM feature_vectors
), spreads AS (
    SELECT place, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS spread
    FROM elements
    GROUP BY place
)
SELECT num_expediente, label, list(coalesce(value / spread, 0) ORDER BY place) AS features
FROM elements JOIN spreads USING (place)
GROUP BY ALL
