SELECT file_name, line_no, semantic_type, rule_kind FROM classified_rows
