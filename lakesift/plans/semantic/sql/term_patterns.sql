-- Which of the five patterns each value and each lexicon term starts with.
SELECT term,
    regexp_matches(plain, '^https?://[!$-_a-z]') AS is_website,
    regexp_matches(plain, '^(\+\d{1,2} ?)?1?-?\.? ?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}') AS is_phone,
    regexp_matches(term, '^\(\d+.?\d*, -?\d+.?\d*\)') AS is_lat_lon,
    regexp_matches(term, '^[a-z]\d[-()0-9a-z]') AS is_building,
    regexp_matches(term, '^\d{5}') AND NOT regexp_matches(term, '^(00000|\d{5}-?0000)') AS is_zip,
    CASE WHEN is_website THEN 'website' WHEN is_phone THEN 'phone_number' WHEN is_lat_lon THEN 'lat_lon_cord'
        WHEN is_building THEN 'building_classification' WHEN is_zip THEN 'zip_code' END AS pattern_type
FROM (
    SELECT term, regexp_replace(term, '[\t-\r\x1c-\x1f\x85\p{Z}]', ' ', 'g') AS plain
    FROM (SELECT term FROM extract_rows UNION SELECT lower(term) FROM lexicon_terms)
)
