WITH harvested AS (
    SELECT term, first(semantic_type ORDER BY n_extracts DESC, semantic_type) AS harvested_type
    FROM harvest_lexicon
    GROUP BY ALL
)
SELECT semantic_type AS old_type, coalesce(pattern_type, harvested_type, semantic_type) AS new_type,
    count(*) AS n_rows, sum(weight)::BIGINT AS total_weight
FROM classified_rows LEFT JOIN harvested USING (term)
WHERE file_name NOT IN (SELECT file_name FROM vocabulary_sources)
GROUP BY 1, 2
