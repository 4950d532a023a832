SELECT term, semantic_type, count(DISTINCT file_name) AS n_extracts, coalesce(sum(weight), 0)::BIGINT AS total_weight,
    pattern_type IS NOT NULL AS is_shadowed
FROM merge_lexicons JOIN term_patterns USING (term) LEFT JOIN extract_rows USING (term)
GROUP BY term, semantic_type, pattern_type
