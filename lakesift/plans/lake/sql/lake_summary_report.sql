WITH profiled AS (
    SELECT dataset_id, [
        name FOR name IN [
            if(n_integer > 0, 'INTEGER (LONG)', NULL), if(n_real > 0, 'REAL', NULL),
            if(n_datetime > 0, 'DATE/TIME', NULL), if(n_text > 0, 'TEXT', NULL)
        ] IF name IS NOT NULL
    ] AS types
    FROM profile_lake
    WHERE status = 'profiled'
)
SELECT 'total' AS section, 'files' AS label, count(DISTINCT dataset_id) AS n FROM profiled
UNION ALL
SELECT 'total', 'columns', count(*) FROM profiled
UNION ALL
SELECT 'type', name, (SELECT count(*) FROM profiled WHERE list_contains(types, name))
FROM unnest(['INTEGER (LONG)', 'REAL', 'DATE/TIME', 'TEXT']) AS every(name)
UNION ALL
SELECT 'combination', array_to_string(types, '+'), count(*) FROM profiled WHERE len(types) > 1 GROUP BY types
