SELECT dataset_id, column_index, cell_type, count(*) AS n FROM typed_cells WHERE cell_type IS NOT NULL GROUP BY ALL
