WITH lines AS (
    SELECT dataset_id, count(*) FILTER (line_text = '') AS n_blank_lines FROM lake_lines GROUP BY ALL
), names AS (
    SELECT dataset_id, count(*) AS n_columns,
        count(DISTINCT nullif(regexp_replace(column_name, ${padding}, '', 'g'), '')) AS n_good_names
    FROM lake_columns
    GROUP BY ALL
)
SELECT dataset_id, coalesce(n_columns, 0)::INT AS n_columns, coalesce(n_rows, 0) AS n_rows, n_blank_lines,
    coalesce(n_repeated_headers, 0) AS n_repeated_headers, coalesce(n_short_rows, 0) AS n_short_rows,
    coalesce(n_long_rows, 0) AS n_long_rows, coalesce(names.n_columns - n_good_names, 0)::INT AS n_bad_names,
    coalesce(lake_files.n_short_rows = 0, false) AS is_valid
FROM lines LEFT JOIN lake_files USING (dataset_id) LEFT JOIN names USING (dataset_id)
