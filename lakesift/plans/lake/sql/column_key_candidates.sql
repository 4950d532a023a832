SELECT dataset_id, column_index, column_name, n_non_empty + n_empty AS n_rows, n_empty > 0 AS has_empty
FROM column_completeness
WHERE n_distinct = n_non_empty + n_empty
