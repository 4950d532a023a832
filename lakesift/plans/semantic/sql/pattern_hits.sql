SELECT file_name, sum(weight)::BIGINT AS total_weight,
    sum(weight * is_website::INT)::BIGINT AS n_website,
    sum(weight * is_phone::INT)::BIGINT AS n_phone,
    sum(weight * is_lat_lon::INT)::BIGINT AS n_lat_lon,
    sum(weight * is_building::INT)::BIGINT AS n_building,
    sum(weight * is_zip::INT)::BIGINT AS n_zip,
    sum(if(list_sum([is_website, is_phone, is_lat_lon, is_building, is_zip]::INT[]) > 1, weight, 0))::BIGINT
        AS n_ambiguous
FROM extract_rows JOIN term_patterns USING (term)
GROUP BY file_name
