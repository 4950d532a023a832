WITH texts AS (
    SELECT DISTINCT false AS is_type, file_name AS owner, term FROM extract_rows
    UNION ALL
    SELECT true, semantic_type, term FROM merge_lexicons
), counted AS (
    SELECT is_type, owner, trigram, count(*) AS n
    FROM (
        SELECT is_type, owner,
            unnest([letters[i] || letters[i + 1] || letters[i + 2] FOR i IN range(1, len(letters) - 1)]) AS trigram
        FROM (SELECT *, regexp_extract_all(term, '(?s).') AS letters FROM texts)
    )
    GROUP BY ALL
), vectors AS (
    SELECT *, sqrt(sum(n * n) OVER (PARTITION BY is_type, owner)) AS norm FROM counted
), cosines AS (
    SELECT a.owner AS file_name, b.owner AS semantic_type, sum(a.n * b.n) / any_value(a.norm * b.norm) AS cosine
    FROM vectors a JOIN vectors b USING (trigram)
    WHERE NOT a.is_type AND b.is_type
    GROUP BY 1, 2
)
SELECT file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY round(cosine, 9) DESC, semantic_type)::INT AS rank_no,
    semantic_type, cosine
FROM cosines
QUALIFY rank_no <= 3
