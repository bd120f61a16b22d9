-- Every finite weather value of the study.
SELECT num_expediente, accidente_grave, feature, value
FROM (UNPIVOT study_accidents ON COLUMNS('^(temperature|wind|rain)') INTO NAME feature VALUE value)
WHERE isfinite(value)
