SELECT file_name, count(*) AS n_lines, count(*) - count(cell_count) AS n_uncounted,
    sum(coalesce(cell_count, 1))::BIGINT AS total_weight, count(DISTINCT coalesce(cell_value, '')) AS n_values,
    sum(length(coalesce(cell_value, '')))::BIGINT AS n_characters
FROM column_values
GROUP BY file_name
