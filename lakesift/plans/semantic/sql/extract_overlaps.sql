-- Every pair of extracts with at least 30 terms each that shares a term.
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_shared,
    a.n_terms + b.n_terms - count(*) AS n_either
FROM extract_terms a JOIN extract_terms b USING (term)
WHERE a.n_terms >= 30 AND b.n_terms >= 30 AND a.file_name <> b.file_name
GROUP BY a.file_name, b.file_name, a.n_terms, b.n_terms
