SELECT incident_zip, report_year, total AS n, previous_total AS previous_n,
    sum(abs(change)) / (2 * total * previous_total) AS mix_shift,
    first(complaint_type ORDER BY change DESC, complaint_type) AS top_riser
FROM (SELECT *, n * previous_total - previous_n * total AS change FROM zip_type_years WHERE n + previous_n > 0)
WHERE change IS NOT NULL
GROUP BY incident_zip, report_year, total, previous_total
