WITH placed AS (
    SELECT * FROM load_stations WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT a.station,
       b.station AS neighbour,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
       coalesce(a.x = b.x AND a.y = b.y AND b.station < a.station, false) AS hidden
FROM placed a LEFT JOIN placed b ON a.codigo != b.codigo
QUALIFY row_number() OVER (PARTITION BY a.codigo ORDER BY distance, b.station) = 1
