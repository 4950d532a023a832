SELECT DISTINCT request_key, received_at, created_date, closed_date, complaint_type, incident_zip, borough
FROM service_requests
QUALIFY received_at = max(received_at) OVER (PARTITION BY request_key)
