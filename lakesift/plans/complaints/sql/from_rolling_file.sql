-- Opens a WITH clause that defines "years" and their "requests".
WITH years AS (SELECT unnest(range(2010, 2019))::INT AS report_year),
requests AS (
    SELECT written_year AS report_year, borough, incident_zip, complaint_type
    FROM dated_requests WHERE file_year IS NULL
)
