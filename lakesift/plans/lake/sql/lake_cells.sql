SELECT dataset_id, line_no, unnest(range(len(header)))::INT AS column_index, unnest(header) AS column_name,
    coalesce(unnest(fields[:len(header)]), '') AS cell_value
FROM lake_records
WHERE fields <> header
