-- Every line of every extract with what each kind of rule says, and the type that wins.
WITH by_keyword AS (
    SELECT term, first(semantic_type ORDER BY rule_order, semantic_type) AS keyword_type
    FROM keyword_matches GROUP BY ALL
), by_lexicon AS (
    SELECT term, semantic_type AS lexicon_type FROM merge_lexicons
)
SELECT extract_rows.*, pattern_type, lexicon_type, keyword_type,
    coalesce(pattern_type, lexicon_type, keyword_type, 'other') AS semantic_type,
    CASE WHEN pattern_type IS NOT NULL THEN 'pattern' WHEN lexicon_type IS NOT NULL THEN 'lexicon'
        WHEN keyword_type IS NOT NULL THEN 'keyword' ELSE 'none' END AS rule_kind
FROM extract_rows JOIN term_patterns USING (term) LEFT JOIN by_lexicon USING (term) LEFT JOIN by_keyword USING (term)
