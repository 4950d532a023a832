-- Every line of every extract with its lower-cased value and its weight.
SELECT file_name, line_no, coalesce(cell_value, '') AS cell_value, lower(coalesce(cell_value, '')) AS term,
    coalesce(cell_count, 1) AS weight
FROM column_values
