SELECT 'id' AS column_name, '^[0-9]+$' AS pattern, (count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9]+')))::BIGINT AS violations FROM loan_extract
UNION ALL
SELECT 'issue_d' AS column_name, '^[A-Z][a-z]{2}-[0-9]{4}$' AS pattern, (count(*) FILTER (WHERE issue_d IS NOT NULL AND NOT regexp_full_match(issue_d, '[A-Z][a-z]{2}-[0-9]{4}')))::BIGINT AS violations FROM loan_extract
UNION ALL
SELECT 'last_pymnt_d' AS column_name, '^[A-Z][a-z]{2}-[0-9]{4}$' AS pattern, (count(*) FILTER (WHERE last_pymnt_d IS NOT NULL AND NOT regexp_full_match(last_pymnt_d, '[A-Z][a-z]{2}-[0-9]{4}')))::BIGINT AS violations FROM loan_extract
UNION ALL
SELECT 'earliest_cr_line' AS column_name, '^[A-Z][a-z]{2}-[0-9]{4}$' AS pattern, (count(*) FILTER (WHERE earliest_cr_line IS NOT NULL AND NOT regexp_full_match(earliest_cr_line, '[A-Z][a-z]{2}-[0-9]{4}')))::BIGINT AS violations FROM loan_extract
UNION ALL
SELECT 'sub_grade' AS column_name, '^[A-G][1-5]$' AS pattern, (count(*) FILTER (WHERE sub_grade IS NOT NULL AND NOT regexp_full_match(sub_grade, '[A-G][1-5]')))::BIGINT AS violations FROM loan_extract
UNION ALL
SELECT 'zip_code' AS column_name, '^[0-9]{3}xx$' AS pattern, (count(*) FILTER (WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]{3}xx')))::BIGINT AS violations FROM loan_extract
