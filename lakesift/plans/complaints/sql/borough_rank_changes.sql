WITH this_year AS (
    SELECT report_year, borough, complaint_type, rank_no FROM borough_ranks WHERE rank_no <= 5
), year_before AS (
    SELECT report_year + 1 AS report_year, borough, complaint_type, rank_no AS previous_rank FROM this_year
)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank_no IS NULL THEN 'left'
    WHEN rank_no < previous_rank THEN 'up' WHEN rank_no > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM this_year FULL JOIN year_before USING (report_year, borough, complaint_type)
WHERE report_year BETWEEN 2005 AND 2018
