SELECT file_name, semantic_type, column_name, n, if(semantic_type = 'other', true_type, NULL) AS label,
    true_type, prediction_type
FROM listed_profiles
WHERE mode = 'hinted'
