-- Every complaint with the year written in its date, its report year, and its real creation day.
SELECT * REPLACE (coalesce(complaint_type, '') AS complaint_type),
    try_cast(regexp_extract(split_part(split_part(created_date, ' ', 1), '/', 3), '^\d{4}$') AS INT) AS written_year,
    coalesce(file_year, written_year) AS report_year,
    try_strptime(regexp_extract(created_date, '^\d\d/\d\d/\d{4}'), '%m/%d/%Y')::DATE AS created_day
FROM service_requests
