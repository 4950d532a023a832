SELECT report_year, complaint_type, count(*)::INT AS n_boroughs, count(*) = 5 AS in_all
FROM borough_ranks
WHERE rank_no <= 3 AND report_year BETWEEN 2004 AND 2018
GROUP BY report_year, complaint_type
