-- Every non-blank line with its fields and its file's header.
WITH split AS (
    SELECT dataset_id, line_no, [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END
        FOR field IN regexp_extract_all(chr(9) || line_text, '\t("(?:[^"]|"")*(?:"[^\t]*|$)|[^\t]*)', 1)
    ] AS fields
    FROM lake_lines
    WHERE line_text <> ''
)
SELECT *, first_value(fields) OVER (PARTITION BY dataset_id ORDER BY line_no) AS header FROM split
