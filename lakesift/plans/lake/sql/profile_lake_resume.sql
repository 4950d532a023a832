WITH stored AS (
    SELECT dataset_id, n_short_rows, count(*)::INT AS n_columns, n_rows, sum(n_empty)::BIGINT AS n_empty,
        (count(*) FILTER (n_distinct = n_rows))::INT AS n_key_columns
    FROM lake_files JOIN column_completeness USING (dataset_id) JOIN pending_datasets USING (dataset_id)
    GROUP BY dataset_id, n_short_rows, n_rows
)
SELECT dataset_id,
    CASE WHEN file_name IS NULL THEN 'skipped' WHEN n_short_rows = 0 THEN 'profiled'
        WHEN n_short_rows > 0 THEN 'recovered' ELSE 'problem' END AS outcome,
    n_columns, n_rows, n_empty, n_key_columns
FROM catalog_ids LEFT JOIN pending_datasets USING (dataset_id) LEFT JOIN stored USING (dataset_id)
