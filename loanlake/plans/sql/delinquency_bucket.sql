{layers}
SELECT id, loan_status, delinquency_bucket FROM silver
