WITH members AS (
    SELECT file_name, family_id, semantic_type AS true_type,
        count(semantic_type) OVER (PARTITION BY family_id, semantic_type) AS n_votes
    FROM column_families JOIN attach_true_labels USING (file_name)
        LEFT JOIN semantic_types ON semantic_type = attach_true_labels.true_type
)
SELECT file_name, family_id, true_type,
    first_value(true_type) OVER (PARTITION BY family_id ORDER BY n_votes DESC, true_type) AS family_type,
    CASE WHEN family_type IS NULL THEN 'unlabelled' WHEN true_type IS NULL THEN 'inherited'
        WHEN true_type = family_type THEN 'agreed' ELSE 'contradicted' END AS status
FROM members
