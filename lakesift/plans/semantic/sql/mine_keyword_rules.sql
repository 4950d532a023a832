WITH held AS (
    SELECT DISTINCT file_name, true_type, unnest(string_split(term, ' ')) AS word
    FROM extract_rows JOIN attach_true_labels USING (file_name)
    WHERE true_type IS NOT NULL
), counted AS (
    SELECT word, true_type AS semantic_type, count(*) AS n_agreeing,
        (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_extracts
    FROM held
    WHERE regexp_full_match(word, '[a-z][a-z]+')
    GROUP BY word, true_type
)
SELECT *, word NOT IN (SELECT lower(keyword) FROM keyword_rules) AS is_new
FROM counted
WHERE semantic_type <> 'other' AND n_agreeing >= 5 AND n_agreeing * 5 >= n_extracts * 4
