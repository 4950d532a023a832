WITH RECURSIVE links AS (
    SELECT file_a, file_b FROM extract_overlaps WHERE n_shared * 5 >= n_either * 4
), reached (file_name, relative) AS (
    SELECT DISTINCT file_name, file_name FROM column_values
    UNION
    SELECT file_name, file_b FROM reached JOIN links ON relative = file_a
)
SELECT file_name, coalesce(any_value(n_terms), 0) AS n_terms, min(relative) AS family_id, count(*) AS family_size
FROM reached LEFT JOIN (SELECT DISTINCT file_name, n_terms FROM extract_terms) USING (file_name)
GROUP BY file_name
