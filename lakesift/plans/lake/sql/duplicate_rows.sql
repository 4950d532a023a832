SELECT dataset_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS n_copies
FROM (SELECT dataset_id, line_no, list(cell_value ORDER BY column_index) AS cells FROM lake_cells GROUP BY ALL)
GROUP BY dataset_id, cells
HAVING n_copies > 1
