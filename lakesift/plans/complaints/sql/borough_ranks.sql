-- Every type's count and rank in every year and borough.
SELECT report_year, borough,
    row_number() OVER (PARTITION BY report_year, borough ORDER BY count(*) DESC, complaint_type)::INT AS rank_no,
    complaint_type, count(*) AS n
FROM combine_request_years JOIN boroughs USING (borough)
GROUP BY report_year, borough, complaint_type
