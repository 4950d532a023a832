SELECT request_key, report_year, coalesce(borough, '') AS borough, coalesce(incident_zip, '') AS incident_zip,
    complaint_type
FROM dated_requests
WHERE report_year IS NOT NULL
