SELECT report_year,
    row_number() OVER (PARTITION BY report_year ORDER BY count(*) DESC, incident_zip, complaint_type)::INT AS rank_no,
    incident_zip, complaint_type, count(*) AS n
FROM reported_requests
GROUP BY report_year, incident_zip, complaint_type
QUALIFY rank_no <= 5
