WITH named AS (
    SELECT *, CASE
        WHEN regexp_full_match(stripped, '\d\d/\d\d/\d{4}') THEN 'us_date'
        WHEN regexp_full_match(stripped, '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)? [AP]M') THEN 'us_12h'
        WHEN regexp_full_match(stripped, '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?') THEN 'us_24h'
        WHEN regexp_full_match(stripped, '\d\d?/\d\d?/(\d\d|\d{4})') THEN 'us_short'
        WHEN regexp_full_match(stripped, '\d{4}-\d\d-\d\d') THEN 'iso_date'
        WHEN regexp_full_match(stripped, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?') THEN 'iso_time'
        WHEN regexp_full_match(stripped, '\d\d?:\d\d(:\d\d)?') THEN 'clock'
    END AS format_name
    FROM typed_cells
)
SELECT dataset_id, column_index, format_name, count(*) AS n, min(stripped) AS example,
    count(*) OVER (PARTITION BY dataset_id, column_index) > 1 AS is_mixed
FROM named
WHERE format_name IS NOT NULL
GROUP BY dataset_id, column_index, format_name
