WITH described AS (
    SELECT dataset_id, column_index, count(*) * 2 <= sum(n) AS can_determine, max(n) * 10 <= sum(n) * 9 AS varies
    FROM column_value_counts
    GROUP BY dataset_id, column_index
), cells AS (
    SELECT * FROM lake_cells JOIN described USING (dataset_id, column_index)
), together AS (
    SELECT dataset_id, a.column_index AS from_index, b.column_index AS to_index,
        a.cell_value AS from_value, b.cell_value AS to_value, count(*) AS n
    FROM cells a JOIN cells b USING (dataset_id, line_no)
    WHERE a.can_determine AND b.varies AND a.column_index <> b.column_index
    GROUP BY ALL
), per_value AS (
    SELECT dataset_id, from_index, to_index, from_value, sum(n) AS n_all, max(n) AS n_kept FROM together GROUP BY ALL
)
SELECT dataset_id, from_index, to_index, sum(n_all)::BIGINT AS n_rows, sum(n_all - n_kept)::BIGINT AS n_violations
FROM per_value
GROUP BY dataset_id, from_index, to_index
HAVING n_violations * 20 <= n_rows
