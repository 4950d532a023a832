-- Opens a WITH clause that defines "years" and their "requests".
WITH years AS (SELECT unnest(range(2004, 2010))::INT AS report_year),
requests AS (SELECT file_year AS report_year, borough, incident_zip, complaint_type FROM dated_requests)
