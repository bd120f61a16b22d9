WITH features AS (
    SELECT measure || suffix AS feature
    FROM (VALUES ('temperature'), ('wind'), ('rain')) measures(measure),
         (VALUES (''), ('_lag1'), ('_lag2')) suffixes(suffix)
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM weather_values a JOIN weather_values b USING (num_expediente)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n, correlation
FROM features a(feature_a) CROSS JOIN features b(feature_b)
LEFT JOIN pairs USING (feature_a, feature_b)
