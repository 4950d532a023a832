-- Every pair of a value and a keyword rule that it matches.
SELECT DISTINCT term, lower(keyword) AS keyword, semantic_type, rule_order
FROM (SELECT DISTINCT term FROM extract_rows)
    JOIN keyword_rules ON contains(' ' || term || ' ', ' ' || lower(keyword) || ' ')
