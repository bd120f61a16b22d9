SELECT 'class' AS section, 'accidente_grave' AS feature, accidente_grave::VARCHAR AS item,
       accidents::DOUBLE AS value
FROM class_balance
UNION ALL
SELECT 'histogram', feature, bin::VARCHAR, accidents FROM feature_histograms
UNION ALL
SELECT 'box', feature, accidente_grave || ':' || figure, value
FROM feature_box_stats
UNPIVOT (value FOR figure IN (q1, median, q3, whisker_low, whisker_high, outliers))
WHERE feature = 'temperature'
UNION ALL
SELECT 'correlation', feature_a, feature_b, correlation FROM feature_correlations
