SELECT DISTINCT id, settlement_status, settlement_date, settlement_amount, settlement_percentage, settlement_term
FROM loan_extract
WHERE regexp_full_match(id, '[0-9]+') AND (settlement_status IS NOT NULL OR settlement_date IS NOT NULL OR settlement_amount IS NOT NULL OR settlement_percentage IS NOT NULL OR settlement_term IS NOT NULL)
