SELECT s.station,
       count(a.station) AS accidents,
       count(*) FILTER (accidente_grave = 1) AS severe,
       count(w.station) AS with_weather,
       median(distance) AS median_distance,
       max(distance) AS max_distance
FROM load_stations s
LEFT JOIN nearest_station a ON a.station = s.station AND isfinite(distance)
LEFT JOIN load_weather w ON w.station = a.station AND w.fecha = a.fecha AND w.hora = a.hora
GROUP BY s.codigo, s.station
