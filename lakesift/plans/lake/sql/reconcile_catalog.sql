WITH files AS (
    SELECT dataset_id, count(*) AS n_lines FROM lake_lines GROUP BY ALL
), results AS (
    SELECT file_name[:-13] AS dataset_id, true AS found FROM finished_files WHERE ends_with(file_name, '_result.json')
)
SELECT dataset_id, coalesce(n_entries, 0) AS n_entries, coalesce(n_lines, 0) AS n_lines,
    found IS NOT NULL AS has_profile,
    CASE WHEN n_entries > 0 AND n_lines > 0 THEN 'ok' WHEN n_entries > 0 THEN 'missing_file'
        WHEN n_lines > 0 THEN 'uncatalogued' ELSE 'orphan_profile' END AS state
FROM catalog_ids FULL JOIN files USING (dataset_id) FULL JOIN results USING (dataset_id)
WHERE dataset_id <> ''
