-- The feature table from the rows received before the default cutoff.
WITH chosen AS (
    SELECT * FROM placed_rows
    WHERE received_at < '2024-01-25'
    QUALIFY preference = min(preference) OVER (PARTITION BY num_expediente)
)
SELECT num_expediente, accidente_grave,
       coalesce(COLUMNS('^(temperature|wind|rain)'), 0),
       hora,
       coalesce(tipo_accidente, 'Desconocido') AS tipo_accidente,
       coalesce(distrito, 'Desconocido') AS distrito,
       coalesce(sexo, 'Desconocido') AS sexo,
       coalesce(estado_meteorologico, 'Desconocido') AS estado_meteorologico,
       coalesce(positiva_alcohol, 'Desconocido') AS positiva_alcohol,
       coalesce(positiva_droga, 'Desconocido') AS positiva_droga,
       coalesce(tipo_persona, 'Desconocido') AS tipo_persona
FROM chosen JOIN earlier_weather USING (station, fecha, hora)
