SELECT id, term, int_rate, emp_title, emp_length, issue_d, annual_inc
FROM loan_extract
WHERE regexp_full_match(id, '[0-9]+')
ORDER BY TRY_CAST(id AS DECIMAL(38,0)) NULLS FIRST, id NULLS FIRST, term NULLS FIRST, int_rate NULLS FIRST,
         emp_title NULLS FIRST, emp_length NULLS FIRST, issue_d NULLS FIRST, annual_inc NULLS FIRST
LIMIT 20
