WITH rules AS (
    SELECT DISTINCT lower(keyword) AS keyword, semantic_type FROM keyword_rules
), matched AS (
    SELECT keyword, pairs.semantic_type, weight, classified_rows.semantic_type AS given_type
    FROM (SELECT DISTINCT term, keyword, semantic_type FROM keyword_matches) pairs JOIN classified_rows USING (term)
)
SELECT keyword, semantic_type, count(weight) AS n_rows, coalesce(sum(weight), 0)::BIGINT AS total_weight,
    coalesce(sum(weight) FILTER (given_type <> semantic_type), 0)::BIGINT AS overruled_weight
FROM rules LEFT JOIN matched USING (keyword, semantic_type)
GROUP BY keyword, semantic_type
