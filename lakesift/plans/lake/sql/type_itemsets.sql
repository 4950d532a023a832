WITH baskets AS (
    SELECT list(cell_type) AS types
    FROM lake_columns LEFT JOIN cell_type_counts USING (dataset_id, column_index)
    GROUP BY dataset_id, column_index
), itemsets AS (
    SELECT list_where(['INTEGER (LONG)', 'REAL', 'DATE/TIME', 'TEXT'], [mask & flag > 0 FOR flag IN [1, 2, 4, 8]])
        AS items
    FROM range(1, 16) AS every(mask)
)
SELECT array_to_string(items, '+') AS itemset, len(items)::INT AS n_types, count(*) AS n_columns,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM itemsets JOIN baskets ON list_has_all(types, items)
GROUP BY items
HAVING count(*) * 100 >= (SELECT count(*) FROM baskets)
