WITH valid AS (SELECT * FROM loan_extract WHERE regexp_full_match(id, '[0-9]+'))
SELECT 'loan_status' AS column_name, loan_status AS value_text, count(*)::BIGINT AS row_count FROM valid GROUP BY loan_status
UNION ALL
SELECT 'term' AS column_name, term AS value_text, count(*)::BIGINT AS row_count FROM valid GROUP BY term
UNION ALL
SELECT 'emp_length' AS column_name, emp_length AS value_text, count(*)::BIGINT AS row_count FROM valid GROUP BY emp_length
