WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id, column_index) AS n_codes
    FROM (
        SELECT DISTINCT dataset_id, column_index, stripped FROM typed_cells WHERE cell_type = 'TEXT' AND stripped <> ''
    )
), key_codes AS (
    SELECT * FROM codes SEMI JOIN column_key_candidates USING (dataset_id, column_index)
), shared AS (
    SELECT child.dataset_id, child.column_index, parent.dataset_id AS parent_dataset_id,
        parent.column_index AS parent_column_index, child.n_codes, count(*) AS n_shared
    FROM codes child JOIN key_codes parent USING (stripped)
    WHERE child.n_codes >= 10 AND child.dataset_id <> parent.dataset_id
    GROUP BY ALL
)
SELECT * FROM shared
WHERE n_shared * 10 >= n_codes * 9
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, column_index ORDER BY n_shared DESC, parent_dataset_id, parent_column_index
) = 1
