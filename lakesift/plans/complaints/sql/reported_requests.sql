-- The complaints of the years that the reports cover.
SELECT * FROM combine_request_years WHERE report_year BETWEEN 2004 AND 2018
