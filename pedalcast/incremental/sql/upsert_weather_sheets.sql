WITH versions AS (
    SELECT *, min(received_at) OVER sheet AS first_at, max(received_at) OVER sheet AS last_at
    FROM sheet_cells
    WHERE station IS NOT NULL AND magnitud IS NOT NULL AND fecha IS NOT NULL
    WINDOW sheet AS (PARTITION BY station, magnitud, fecha)
), means AS (
    SELECT station, magnitud, fecha, received_at, first_at, hour, avg(value) AS mean
    FROM versions
    WHERE received_at = last_at
    GROUP BY ALL
)
SELECT station, magnitud, fecha, received_at,
       list(mean ORDER BY hour) AS hour_values,
       CASE WHEN first_at >= '2024-01-25' THEN 'inserted'
            WHEN received_at < '2024-01-25' THEN 'kept'
            ELSE 'replaced' END AS change
FROM means
GROUP BY ALL
