SELECT num_expediente, accidente_grave,
       coalesce(COLUMNS('^(temperature|wind|rain)'), 0),
       hora,
       coalesce(tipo_accidente, 'Desconocido') AS tipo_accidente,
       coalesce(distrito, 'Desconocido') AS distrito,
       coalesce(sexo, 'Desconocido') AS sexo,
       coalesce(estado_meteorologico, 'Desconocido') AS estado_meteorologico,
       coalesce(positiva_alcohol, 'Desconocido') AS positiva_alcohol,
       coalesce(positiva_droga, 'Desconocido') AS positiva_droga,
       coalesce(tipo_persona, 'Desconocido') AS tipo_persona,
       load_weather.station IS NOT NULL AS has_weather
FROM chosen_rows LEFT JOIN load_weather USING (station, fecha, hora)
