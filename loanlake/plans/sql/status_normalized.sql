{layers}
SELECT id, loan_status, loan_status_normalized FROM silver
