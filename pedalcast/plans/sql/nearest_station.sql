SELECT num_expediente, station, distance, fecha, hora, accidente_grave FROM chosen_rows
