SELECT lower(term) AS term, first(semantic_type ORDER BY load_order DESC, semantic_type) AS semantic_type,
    count(DISTINCT semantic_type)::INT AS n_types
FROM lexicon_terms
GROUP BY 1
