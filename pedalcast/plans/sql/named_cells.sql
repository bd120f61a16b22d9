-- The sound lines, each with a map from column name to cell.
WITH single_cells AS (
    SELECT file_name, line_no,
           replace(lower(unnest(header)), 'estado_meteorológico', 'estado_meteorologico') AS name,
           nullif(unnest(cells), '') AS text,
           generate_subscripts(cells, 1) AS place
    FROM judged_lines
    WHERE verdict = 'ok'
), first_of_name AS (
    SELECT * FROM single_cells
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, name ORDER BY place) = 1
)
SELECT file_name, line_no, map_from_entries(list((name, text))) AS cell
FROM first_of_name
GROUP BY ALL
