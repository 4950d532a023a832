SELECT true_type, prediction_type, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY true_type) AS share_of_true,
    min(file_name) AS example_file
FROM predict_column_types JOIN attach_true_labels USING (file_name)
WHERE true_type IS NOT NULL
GROUP BY true_type, prediction_type
