-- Every header field of every file.
SELECT dataset_id, unnest(range(len(header)))::INT AS column_index, unnest(header) AS column_name, n_rows
FROM lake_files
