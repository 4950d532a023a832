SELECT dataset_id, column_index, column_name, avg(is_empty::INT) AS empty_share,
    (count(DISTINCT cell_type) FILTER (stripped <> ''))::INT AS n_types,
    count(*) FILTER (is_empty) * 2 > count(*) AS mostly_missing, n_types > 1 AS mixed_types
FROM typed_cells
GROUP BY dataset_id, column_index, column_name
HAVING mostly_missing OR mixed_types
