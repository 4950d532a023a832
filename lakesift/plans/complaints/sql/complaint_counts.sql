SELECT report_year, place_kind, place, complaint_type, count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY place_kind, place, complaint_type))::BIGINT AS n_all_years
FROM (
    SELECT *, unnest(['borough', 'zip']) AS place_kind, unnest([borough, incident_zip]) AS place FROM reported_requests
)
GROUP BY report_year, place_kind, place, complaint_type
