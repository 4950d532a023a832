WITH reach AS (
    SELECT true_type, term, count(DISTINCT file_name) AS n_extracts, sum(weight)::BIGINT AS total_weight
    FROM classified_rows JOIN attach_true_labels USING (file_name)
    WHERE rule_kind = 'none' AND true_type IS NOT NULL AND term <> ''
    GROUP BY true_type, term
)
SELECT true_type,
    row_number() OVER (PARTITION BY true_type ORDER BY n_extracts DESC, total_weight DESC, term)::INT AS rank_no,
    term, n_extracts, total_weight
FROM reach
QUALIFY rank_no <= 20
