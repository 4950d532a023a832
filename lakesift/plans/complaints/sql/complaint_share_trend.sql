SELECT incident_zip, complaint_type, report_year, n, n / total AS share, previous_n / previous_total AS previous_share,
    sign(n * previous_total - previous_n * total)::INT AS direction
FROM zip_type_years
