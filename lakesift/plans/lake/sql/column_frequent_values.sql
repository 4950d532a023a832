SELECT dataset_id, column_index, rank_no, regexp_replace(raw, ${padding}, '', 'g') AS cell_value, n
FROM (
    SELECT dataset_id, column_index, cell_value AS raw, n,
        row_number() OVER (PARTITION BY dataset_id, column_index ORDER BY n DESC, cell_value)::INT AS rank_no
    FROM column_value_counts
)
WHERE rank_no <= 5
