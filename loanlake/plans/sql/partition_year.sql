SELECT id, issue_d,
       CASE WHEN length(issue_d) >= 4 THEN right(issue_d, 4) ELSE 'unknown' END AS issue_year
FROM loan_extract
