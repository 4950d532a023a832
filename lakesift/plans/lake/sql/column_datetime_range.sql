SELECT dataset_id, column_index, count(*) AS n, min(moment).text AS min_value, max(moment).text AS max_value
FROM typed_cells
WHERE cell_type = 'DATE/TIME'
GROUP BY dataset_id, column_index
