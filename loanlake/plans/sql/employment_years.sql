{layers}
SELECT id, emp_length, emp_length_years FROM silver
