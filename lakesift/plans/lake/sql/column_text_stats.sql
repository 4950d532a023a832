WITH texts AS (
    SELECT DISTINCT dataset_id, column_index, stripped AS text_value, length(stripped)::INT AS text_length,
        count(*) OVER whole AS n_text, avg(length(stripped)) OVER whole AS mean_length
    FROM typed_cells
    WHERE cell_type = 'TEXT'
    WINDOW whole AS (PARTITION BY dataset_id, column_index)
), sides AS (
    SELECT *, 'shortest' AS side, text_length AS score FROM texts
    UNION ALL
    SELECT *, 'longest', -text_length FROM texts
)
SELECT dataset_id, column_index, side,
    row_number() OVER (PARTITION BY dataset_id, column_index, side ORDER BY score, text_value)::INT AS rank_no,
    text_value, text_length, n_text, mean_length
FROM sides
QUALIFY rank_no <= 5
