-- The weight of each type in each extract, and its place among the candidates for the prediction.
SELECT file_name, semantic_type, sum(weight)::BIGINT AS n,
    row_number() OVER (PARTITION BY file_name ORDER BY semantic_type = 'other', n DESC, semantic_type) AS place
FROM classified_rows
GROUP BY file_name, semantic_type
