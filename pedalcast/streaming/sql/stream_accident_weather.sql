SELECT DISTINCT num_expediente, station, fecha, hora, temperature, wind, rain
FROM stream_accident_stations JOIN load_weather USING (station, fecha, hora)
