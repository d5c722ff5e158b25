SELECT id, loan_amnt, issue_d, loan_status
FROM loan_extract
WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9]+')
