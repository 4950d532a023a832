SELECT column_name, count(*) FILTER (NOT is_empty) AS n_non_empty, count(*) FILTER (is_empty) AS n_empty,
    count(*) FILTER (cell_type = 'INTEGER (LONG)') AS n_integer, count(*) FILTER (cell_type = 'REAL') AS n_real,
    count(*) FILTER (cell_type = 'DATE/TIME') AS n_datetime, count(*) FILTER (cell_type = 'TEXT') AS n_text,
    min(number) AS number_min, max(number) AS number_max, favg(number) AS number_mean,
    stddev_pop(number - lowest) AS number_stddev, min(moment).text AS datetime_min, max(moment).text AS datetime_max,
    avg(length(stripped)) FILTER (cell_type = 'TEXT') AS text_mean_length
FROM (SELECT *, min(number) OVER (PARTITION BY column_name) AS lowest FROM typed_request_cells)
GROUP BY column_name
