SELECT file_name, any_value(semantic_type) FILTER (place = 1) AS prediction_type,
    any_value(n) FILTER (place = 1) AS prediction_weight,
    any_value(semantic_type) FILTER (place = 2 AND semantic_type <> 'other') AS runner_up,
    coalesce(any_value(n) FILTER (semantic_type = 'other'), 0) AS other_weight, sum(n)::BIGINT AS total_weight
FROM type_histograms
GROUP BY file_name
