SELECT station, magnitud, fecha, hora, value
FROM sheet_cells
WHERE station IS NOT NULL AND magnitud IS NOT NULL AND fecha IS NOT NULL AND value IS NOT NULL
