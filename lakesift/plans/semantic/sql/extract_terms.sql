-- The distinct stripped, lower-cased, non-empty values of each extract, and their number.
SELECT *, count(*) OVER (PARTITION BY file_name) AS n_terms
FROM (SELECT DISTINCT file_name, regexp_replace(term, ${padding}, '', 'g') AS term FROM extract_rows)
WHERE term <> ''
