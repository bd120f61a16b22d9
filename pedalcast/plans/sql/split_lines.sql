-- Every delivered line with its cells; none if it is blank or has bad quotes.
WITH texts AS (
    SELECT file_name, line_no,
           regexp_replace(line, '^\x{FEFF}', '') AS text,
           '([[:space:]]*"(?:[^"]|"")*"[[:space:]]*|[^;"]*);' AS cell_pattern
    FROM source_lines
), raw_cells AS (
    SELECT file_name, line_no,
           regexp_full_match(text, '[[:space:]]*') AS blank,
           NOT regexp_full_match(text || ';', '(?:' || cell_pattern || ')+') AS bad_quotes,
           [trim(cell, E' \t\n\x0b\f\r')
            FOR cell IN regexp_extract_all(text || ';', cell_pattern, 1)] AS cells
    FROM texts
)
SELECT * REPLACE (
    CASE WHEN blank OR bad_quotes THEN []
         ELSE [CASE WHEN starts_with(cell, '"')
                    THEN trim(replace(cell[2:-2], '""', '"'), E' \t\n\x0b\f\r')
                    ELSE cell END
               FOR cell IN cells] END AS cells
)
FROM raw_cells
