WITH shifted AS (
    SELECT *, number - min(number) OVER (PARTITION BY dataset_id, column_index) AS excess
    FROM typed_cells
    WHERE number IS NOT NULL
)
SELECT dataset_id, line_no, column_index, number AS number_value,
    (excess - avg(excess) OVER pool) / nullif(stddev_pop(excess) OVER pool, 0) AS z_score
FROM shifted
WINDOW pool AS (PARTITION BY dataset_id, column_index)
QUALIFY round(abs(z_score), 6) > 3
