SELECT dataset_id, dataset_id || '.tsv.gz' AS file_name
FROM catalog_ids
WHERE dataset_id || '_result.json' NOT IN (SELECT file_name FROM finished_files)
