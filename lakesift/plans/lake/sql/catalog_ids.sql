-- The stripped, non-empty ids of the catalog, with how often each is listed.
SELECT id AS dataset_id, count(*) AS n_entries
FROM (SELECT regexp_replace(dataset_id, ${padding}, '', 'g') AS id FROM lake_catalog)
WHERE id <> ''
GROUP BY id
