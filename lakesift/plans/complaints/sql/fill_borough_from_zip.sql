WITH coded AS (
    SELECT request_key, borough, coalesce(borough IN (SELECT borough FROM boroughs), false) AS is_valid,
        regexp_extract(regexp_replace(incident_zip, ${padding}, '', 'g'), '^\d{5}') AS code,
        upper(regexp_extract(regexp_replace(borough, ${padding}, '', 'g'), '^[A-Za-z ]+$')) AS respelled
    FROM service_requests
), by_code AS (
    SELECT code, first(borough ORDER BY n DESC, borough) AS by_zip
    FROM (SELECT code, borough, count(*) AS n FROM coded WHERE is_valid AND code NOT IN ('', '00000') GROUP BY ALL)
    GROUP BY code
)
SELECT request_key, coded.borough, coalesce(boroughs.borough, by_zip) AS filled_borough,
    CASE WHEN boroughs.borough IS NOT NULL THEN 'spelling' WHEN by_zip IS NOT NULL THEN 'zip'
        ELSE 'none' END AS filled_by
FROM coded LEFT JOIN by_code USING (code) LEFT JOIN boroughs ON respelled = boroughs.borough
WHERE NOT is_valid
