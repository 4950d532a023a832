WITH filled AS (
    SELECT * FROM typed_cells WHERE stripped NOT IN ('', 'No Data')
), main AS (
    SELECT dataset_id, column_index, cell_type AS main_type
    FROM filled
    GROUP BY dataset_id, column_index, cell_type
    QUALIFY count(*) * 2 > sum(count(*)) OVER (PARTITION BY dataset_id, column_index)
)
SELECT dataset_id, line_no, column_index, cell_value, cell_type, main_type
FROM filled JOIN main USING (dataset_id, column_index)
WHERE cell_type <> main_type
