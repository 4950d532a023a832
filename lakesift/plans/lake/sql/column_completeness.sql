SELECT dataset_id, column_index, column_name,
    count(*) FILTER (cell_value NOT IN ('', 'No Data')) AS n_non_empty,
    count(*) FILTER (cell_value IN ('', 'No Data')) AS n_empty,
    count(DISTINCT cell_value) AS n_distinct
FROM lake_columns LEFT JOIN lake_cells USING (dataset_id, column_index, column_name)
GROUP BY ALL
