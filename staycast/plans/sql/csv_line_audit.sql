SELECT file_name, line_kind, count(*) AS n_lines, min(line_id) AS first_line_id FROM $parsed_lines GROUP BY ALL
