WITH terms AS (
    SELECT dataset_id, column_index, lower(cell_value) AS term, n,
        regexp_replace(term, '[\t-\r\x1c-\x1f\x85\p{Z}]', ' ', 'g') AS plain
    FROM column_value_counts
    WHERE cell_value NOT IN ('', 'No Data')
), by_keyword AS (
    SELECT term, first(semantic_type ORDER BY rule_order, semantic_type) AS keyword_type
    FROM (SELECT DISTINCT term FROM terms)
        JOIN keyword_rules ON contains(' ' || term || ' ', ' ' || lower(keyword) || ' ')
    GROUP BY ALL
), histograms AS (
    SELECT dataset_id, column_index, CASE
        WHEN regexp_matches(term, '^https?://[!$-_a-z]') THEN 'website'
        WHEN regexp_matches(plain, '^(\+\d{1,2} ?)?1?-?\.? ?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}') THEN 'phone_number'
        WHEN regexp_matches(term, '^\(\d+.?\d*, -?\d+.?\d*\)') THEN 'lat_lon_cord'
        WHEN regexp_matches(term, '^[a-z]\d[-()0-9a-z]') THEN 'building_classification'
        WHEN regexp_matches(term, '^\d{5}') AND NOT regexp_matches(term, '^(00000|\d{5}-?0000)') THEN 'zip_code'
        ELSE coalesce(semantic_type, keyword_type, 'other') END AS given_type,
        sum(n)::BIGINT AS n
    FROM terms LEFT JOIN merge_lexicons USING (term) LEFT JOIN by_keyword USING (term)
    GROUP BY 1, 2, 3
)
SELECT dataset_id, column_index, column_name,
    first(given_type ORDER BY given_type = 'other', n DESC, given_type) AS prediction_type,
    coalesce(first(n ORDER BY given_type = 'other', n DESC), 0) AS n_predicted, coalesce(sum(n), 0)::BIGINT AS n_cells
FROM lake_columns LEFT JOIN histograms USING (dataset_id, column_index)
GROUP BY dataset_id, column_index, column_name
