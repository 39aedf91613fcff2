SELECT file_name, outcome, count(*) AS n_lines, min(line_id) AS first_line_id FROM $sorted_lines GROUP BY ALL
