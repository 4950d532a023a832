WITH cells AS (
    SELECT *, min(number) OVER (PARTITION BY column_name, cell_type) AS lowest,
        count(*) OVER (PARTITION BY column_name, cell_value) AS n_equal
    FROM typed_request_cells
)
SELECT column_name, count(*) FILTER (NOT is_empty) AS n_non_empty, count(*) FILTER (is_empty) AS n_empty,
    count(DISTINCT cell_value) AS n_distinct, max(n_equal) = 1 AS is_key,
    first(stripped ORDER BY n_equal DESC, cell_value) AS top_value,
    ${profile_measures}
FROM cells
GROUP BY column_name
