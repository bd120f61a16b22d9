-- Every delivered line with its file's header and its verdict.
SELECT file_name, line_no, cells,
       first(cells) OVER file AS header,
       CASE WHEN line_no = first(line_no) OVER file THEN 'header'
            WHEN blank THEN 'blank'
            WHEN bad_quotes THEN 'bad_quotes'
            WHEN cells = header THEN 'repeated_header'
            WHEN len(cells) < len(header) THEN 'too_few_cells'
            WHEN len(cells) > len(header) THEN 'too_many_cells'
            ELSE 'ok' END AS verdict
FROM split_lines
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
