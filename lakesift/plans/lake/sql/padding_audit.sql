SELECT dataset_id, column_index,
    count(*) FILTER (stripped <> cell_value) AS n_padded,
    count(*) FILTER (stripped = '' AND cell_value <> '') AS n_only_space,
    count(DISTINCT cell_value) AS n_distinct_raw,
    count(DISTINCT stripped) AS n_distinct_stripped,
    count(DISTINCT lower(stripped)) AS n_distinct_folded
FROM typed_cells
GROUP BY ALL
