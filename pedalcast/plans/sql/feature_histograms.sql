WITH extremes AS (
    SELECT feature,
           min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS low,
           max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS high
    FROM weather_values
    GROUP BY feature
), counts AS (
    SELECT feature, least(floor(10 * (value - low) / (high - low) + 1e-9), 9)::INT AS bin,
           count(*) AS accidents
    FROM weather_values JOIN extremes USING (feature)
    GROUP BY ALL
)
SELECT feature, bin,
       low + bin * (high - low) / 10 AS bin_start,
       low + (bin + 1) * (high - low) / 10 AS bin_end,
       coalesce(accidents, 0) AS accidents
FROM (SELECT *, unnest(range(10))::INT AS bin FROM extremes) LEFT JOIN counts USING (feature, bin)
