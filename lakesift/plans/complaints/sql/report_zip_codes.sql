-- The ZIP codes that the reports cover.
SELECT unnest(range(10000, 10293))::VARCHAR AS incident_zip
