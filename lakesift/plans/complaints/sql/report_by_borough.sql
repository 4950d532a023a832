-- Continues a WITH clause that defines "years" and "requests".
, leaders AS (
    SELECT report_year, borough, list(complaint_type ORDER BY n DESC, complaint_type) AS types
    FROM (SELECT report_year, borough, complaint_type, count(*) AS n FROM requests GROUP BY ALL)
    GROUP BY ALL
)
SELECT report_year, borough, types[1] AS type_1, types[2] AS type_2, types[3] AS type_3, types[4] AS type_4,
    types[5] AS type_5
FROM (SELECT * FROM boroughs, years) LEFT JOIN leaders USING (report_year, borough)
