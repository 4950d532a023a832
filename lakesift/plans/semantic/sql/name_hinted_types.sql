WITH named AS (
    SELECT *, replace(lower(regexp_replace(file_name, '^[^.]*\.?', '')), '_', ' ') AS name, CASE
        WHEN contains(name, 'first name') OR contains(name, 'last name') THEN 'person_name'
        WHEN contains(name, 'business') THEN 'business_name'
        WHEN contains(name, 'address') THEN 'address'
        WHEN contains(name, 'street') THEN 'street_name' END AS hint
    FROM type_histograms
), hinted AS (
    SELECT file_name, hint, CASE
        WHEN hint = 'address' AND semantic_type = 'street_name' OR hint <> 'address' AND semantic_type = 'other'
            THEN hint
        ELSE semantic_type END AS prediction_type,
        sum(n)::BIGINT AS prediction_weight
    FROM named
    GROUP BY 1, 2, 3
)
SELECT * FROM hinted
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY prediction_type = 'other', prediction_weight DESC, prediction_type
) = 1
