-- The aggregates of a full profile, over typed cells that know the "lowest" number of their type.
count(*) FILTER (cell_type = 'INTEGER (LONG)') AS n_integer,
count(*) FILTER (cell_type = 'REAL') AS n_real,
count(*) FILTER (cell_type = 'DATE/TIME') AS n_datetime,
count(*) FILTER (cell_type = 'TEXT') AS n_text,
(min(number) FILTER (cell_type = 'INTEGER (LONG)'))::BIGINT AS integer_min,
(max(number) FILTER (cell_type = 'INTEGER (LONG)'))::BIGINT AS integer_max,
favg(number) FILTER (cell_type = 'INTEGER (LONG)') AS integer_mean,
stddev_pop(number - lowest) FILTER (cell_type = 'INTEGER (LONG)') AS integer_stddev,
min(number) FILTER (cell_type = 'REAL') AS real_min,
max(number) FILTER (cell_type = 'REAL') AS real_max,
favg(number) FILTER (cell_type = 'REAL') AS real_mean,
stddev_pop(number - lowest) FILTER (cell_type = 'REAL') AS real_stddev,
min(moment).text AS datetime_min,
max(moment).text AS datetime_max,
avg(length(stripped)) FILTER (cell_type = 'TEXT') AS text_mean_length
