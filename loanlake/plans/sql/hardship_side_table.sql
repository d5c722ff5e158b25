SELECT DISTINCT id, hardship_type, hardship_reason, hardship_status, hardship_amount, hardship_start_date, hardship_end_date
FROM loan_extract
WHERE regexp_full_match(id, '[0-9]+') AND (hardship_type IS NOT NULL OR hardship_reason IS NOT NULL OR hardship_status IS NOT NULL OR hardship_amount IS NOT NULL OR hardship_start_date IS NOT NULL OR hardship_end_date IS NOT NULL)
