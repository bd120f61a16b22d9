SELECT num_expediente, station, fecha, hora, accidente_grave,
       CASE WHEN fecha IS NULL THEN 'no_date'
            WHEN regexp_full_match(hora, 'H(0[1-9]|1[0-9]|2[0-4])') IS NOT TRUE THEN 'bad_hour'
            WHEN station NOT IN (SELECT station FROM load_weather) THEN 'silent_station'
            WHEN NOT EXISTS (FROM load_weather w WHERE w.station = a.station AND w.fecha = a.fecha)
                 THEN 'missing_day'
            ELSE 'missing_hour' END AS reason
FROM nearest_station a ANTI JOIN load_weather USING (station, fecha, hora)
