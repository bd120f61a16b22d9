SELECT file_name, line_no, verdict, len(cells)::INT AS cells FROM judged_lines
