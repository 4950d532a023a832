SELECT file_name, first(true_type ORDER BY label_no) AS true_type, count(label_no) AS n_labels,
    count(DISTINCT true_type) > 1 AS has_conflict
FROM (SELECT DISTINCT file_name FROM column_values)
    LEFT JOIN column_labels ON replace(file_name, '''', '') = replace(file_ref, '''', '')
GROUP BY file_name
