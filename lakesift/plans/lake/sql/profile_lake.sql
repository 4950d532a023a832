WITH accepted AS (
    SELECT dataset_id FROM lake_files SEMI JOIN catalog_ids USING (dataset_id) WHERE n_short_rows = 0
), cells AS (
    SELECT * EXCLUDE (column_name), min(number) OVER (PARTITION BY dataset_id, column_index, cell_type) AS lowest
    FROM typed_cells
), tops AS (
    SELECT dataset_id, column_index, cell_value AS top_value FROM column_frequent_values WHERE rank_no = 1
)
SELECT dataset_id, column_index, 'profiled' AS status, column_name, n_non_empty, n_empty, n_distinct,
    n_distinct = n_non_empty + n_empty AS is_key, top_value,
    ${profile_measures}
FROM column_completeness
    JOIN accepted USING (dataset_id)
    LEFT JOIN tops USING (dataset_id, column_index)
    LEFT JOIN cells USING (dataset_id, column_index)
GROUP BY dataset_id, column_index, column_name, n_non_empty, n_empty, n_distinct, top_value
UNION ALL BY NAME
SELECT dataset_id, -1 AS column_index, 'problem' AS status FROM catalog_ids ANTI JOIN accepted USING (dataset_id)
