-- Continues a WITH clause that defines "years" and "requests".
, leaders AS (
    SELECT report_year, incident_zip, list(complaint_type ORDER BY n DESC, complaint_type) AS types,
        list(n ORDER BY n DESC) AS counts
    FROM (SELECT report_year, incident_zip, complaint_type, count(*) AS n FROM requests GROUP BY ALL)
    GROUP BY ALL
)
SELECT report_year, incident_zip AS neighbor, types[1] AS type_1, counts[1] AS n_1, types[2] AS type_2,
    counts[2] AS n_2,
    types[3] AS type_3, counts[3] AS n_3
FROM (SELECT * FROM report_zip_codes, years) LEFT JOIN leaders USING (report_year, incident_zip)
