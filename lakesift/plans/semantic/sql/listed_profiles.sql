-- The histogram and the prediction of every listed extract, with the true type as a hint and without.
WITH renamed AS (
    SELECT mode, file_name, column_name, true_type, n, CASE
        WHEN mode = 'hinted' AND semantic_type = 'street_name' AND true_type = 'address' THEN true_type
        WHEN mode = 'hinted' AND semantic_type = 'other'
            AND true_type IN ('street_name', 'business_name', 'person_name') THEN true_type
        ELSE semantic_type END AS semantic_type
    FROM (SELECT *, unnest(['hinted', 'blind']) AS mode FROM type_histograms)
        JOIN read_column_manifests USING (file_name)
        JOIN attach_true_labels USING (file_name)
), merged AS (
    SELECT mode, file_name, column_name, true_type, semantic_type, sum(n)::BIGINT AS n FROM renamed GROUP BY ALL
)
SELECT *, first_value(semantic_type) OVER (
    PARTITION BY mode, file_name ORDER BY semantic_type = 'other', n DESC, semantic_type
) AS prediction_type
FROM merged
