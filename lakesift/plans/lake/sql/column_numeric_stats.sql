SELECT dataset_id, column_index, cell_type, count(*) AS n, min(number) AS min_value, max(number) AS max_value,
    favg(number) AS mean, stddev_pop(number - lowest) AS stddev
FROM (
    SELECT *, min(number) OVER (PARTITION BY dataset_id, column_index, cell_type) AS lowest
    FROM typed_cells
    WHERE number IS NOT NULL
)
GROUP BY ALL
