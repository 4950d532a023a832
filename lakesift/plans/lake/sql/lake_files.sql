-- Every file that has a header, with its data rows counted.
SELECT dataset_id, header,
    count(*) FILTER (fields <> header) AS n_rows,
    count(*) FILTER (fields = header) - 1 AS n_repeated_headers,
    count(*) FILTER (len(fields) < len(header)) AS n_short_rows,
    count(*) FILTER (len(fields) > len(header)) AS n_long_rows
FROM lake_records
GROUP BY ALL
