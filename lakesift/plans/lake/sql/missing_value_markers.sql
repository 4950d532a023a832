SELECT lower(regexp_replace(cell_value, ${padding}, '', 'g')) AS marker, count(DISTINCT dataset_id) AS n_files,
    count(DISTINCT (dataset_id, column_index)) AS n_columns, count(*) AS n_cells
FROM off_type_cells
WHERE cell_type = 'TEXT' AND NOT regexp_matches(cell_value, '\p{Nd}')
GROUP BY marker
HAVING n_files >= 3
