WITH signed AS (
    SELECT dataset_id, n_rows,
        list_sort(list(DISTINCT lower(regexp_replace(column_name, ${padding}, '', 'g')))) AS signature
    FROM lake_columns
    GROUP BY dataset_id, n_rows
)
SELECT dataset_id, min(dataset_id) OVER alike AS group_id, count(*) OVER alike AS n_files,
    (sum(n_rows) OVER alike)::BIGINT AS n_group_rows
FROM signed
WINDOW alike AS (PARTITION BY signature)
