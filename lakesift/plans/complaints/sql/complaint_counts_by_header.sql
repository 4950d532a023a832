WITH split AS (
    SELECT dataset_id, string_split(line_text, chr(9)) AS fields,
        first_value(fields) OVER (PARTITION BY dataset_id ORDER BY line_no) AS header
    FROM lake_lines
    WHERE line_text <> ''
)
SELECT dataset_id, coalesce(fields[list_position(header, 'Borough')], '') AS borough,
    coalesce(fields[list_position(header, 'Complaint Type')], '') AS complaint_type, count(*) AS n
FROM split
WHERE fields <> header AND list_has_all(header, ['Borough', 'Complaint Type'])
GROUP BY ALL
