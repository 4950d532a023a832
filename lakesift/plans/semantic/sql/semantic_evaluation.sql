WITH scored AS (
    SELECT DISTINCT mode, file_name, true_type, prediction_type
    FROM listed_profiles
    WHERE true_type IN (SELECT semantic_type FROM semantic_types)
)
SELECT mode, semantic_type,
    count(*) FILTER (true_type = semantic_type AND prediction_type = semantic_type) AS n_correct,
    count(*) FILTER (true_type = semantic_type) AS n_true,
    count(*) FILTER (prediction_type = semantic_type) AS n_predicted,
    n_correct / nullif(n_predicted, 0) AS type_precision, n_correct / nullif(n_true, 0) AS type_recall
FROM (SELECT unnest(['hinted', 'blind']) AS mode, semantic_type FROM semantic_types) LEFT JOIN scored USING (mode)
GROUP BY mode, semantic_type
