-- For each pair of ZIP code and type and every year: its count and the code's total, now and the year before.
WITH counts AS (
    SELECT incident_zip, complaint_type, report_year, count(*) AS n
    FROM reported_requests JOIN report_zip_codes USING (incident_zip)
    GROUP BY ALL
), filled AS (
    SELECT incident_zip, complaint_type, report_year, coalesce(n, 0) AS n,
        (sum(counts.n) OVER (PARTITION BY incident_zip, report_year))::BIGINT AS total
    FROM (SELECT DISTINCT incident_zip, complaint_type, unnest(range(2004, 2019))::INT AS report_year FROM counts)
        LEFT JOIN counts USING (incident_zip, complaint_type, report_year)
)
SELECT *, lag(n) OVER years AS previous_n, lag(total) OVER years AS previous_total
FROM filled
WINDOW years AS (PARTITION BY incident_zip, complaint_type ORDER BY report_year)
