-- Continues a WITH clause that defines "cells".
, stripped_cells AS (
    SELECT *, regexp_replace(cell_value, ${padding}, '', 'g') AS stripped FROM cells
), named AS (
    SELECT *, CASE
        WHEN stripped = 'No Data' THEN NULL
        WHEN regexp_full_match(stripped, '\d+\.\d+') THEN 'REAL'
        WHEN regexp_full_match(stripped, '-?\d{1,10}') THEN 'INTEGER (LONG)'
        WHEN regexp_full_match(stripped, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            OR regexp_matches(stripped, '^\d\d/\d\d/\d{4}') THEN 'DATE/TIME'
        ELSE 'TEXT' END AS cell_type,
        CASE WHEN stripped[3] = '/' THEN stripped[11:] ELSE ' ' || stripped END AS after_date
    FROM stripped_cells
)
SELECT * EXCLUDE (after_date),
    cell_value IN ('', 'No Data') AS is_empty,
    CASE WHEN cell_type IN ('REAL', 'INTEGER (LONG)') THEN try_cast(stripped AS DOUBLE) END AS number,
    CASE WHEN cell_type = 'DATE/TIME' THEN {
        'day': CASE WHEN stripped[3] = '/' THEN stripped[7:10] || stripped[1:2] || stripped[4:5] ELSE '00000000' END,
        'time': CASE
            WHEN regexp_full_match(after_date, ' ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(after_date[2:], ['%H:%M:%S', '%H:%M'])::TIME
            WHEN regexp_full_match(after_date, ' (0[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AP]M')
                THEN try_strptime(after_date[2:], ['%I:%M:%S %p', '%I:%M %p'])::TIME
            ELSE TIME '00:00' END,
        'text': stripped
    } END AS moment
FROM named
