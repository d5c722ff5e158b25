{layers}
SELECT id, issue_d, issue_d_parsed, last_pymnt_d, last_pymnt_d_parsed, earliest_cr_line, earliest_cr_line_parsed
FROM silver
