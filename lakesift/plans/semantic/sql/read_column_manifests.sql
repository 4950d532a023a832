WITH names AS (
    SELECT file_name, count(*) AS n_mentions, regexp_full_match(file_name, '(?s)[^.]+\..+\.txt\.gz') AS well_formed
    FROM (
        SELECT unnest(string_split(regexp_replace(line_text, '[ '']', '', 'g'), ',')) AS file_name FROM column_manifests
    )
    WHERE file_name <> ''
    GROUP BY file_name
)
SELECT file_name, if(well_formed, split_part(file_name, '.', 1), NULL) AS dataset_id,
    file_name[length(dataset_id) + 2:-8] AS column_name, dataset_id || '.tsv.gz' AS table_file, n_mentions
FROM names
