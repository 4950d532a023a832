SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS pair_no, cell_value, weight
FROM extract_rows SEMI JOIN read_column_manifests USING (file_name)
QUALIFY pair_no <= 10
