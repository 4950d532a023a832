SELECT file_name, semantic_type, n, n / nullif(sum(n) OVER (PARTITION BY file_name), 0) AS share,
    place = 1 AS is_prediction
FROM type_histograms
