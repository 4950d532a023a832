SELECT dataset_id, column_index, column_name, cell_value, count(*) AS n FROM lake_cells GROUP BY ALL
