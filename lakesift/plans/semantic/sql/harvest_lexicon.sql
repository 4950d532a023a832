SELECT term, semantic_type, count(DISTINCT file_name) AS n_extracts
FROM extract_rows JOIN vocabulary_sources USING (file_name)
WHERE term <> ''
GROUP BY ALL
