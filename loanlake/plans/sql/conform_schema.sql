{layers}
SELECT id, loan_amnt, funded_amnt, term, int_rate, installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, dti, application_type, purpose, title, zip_code, addr_state, issue_d, last_pymnt_d, earliest_cr_line, loan_status, pymnt_plan, out_prncp, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, fico_range_low, fico_range_high, revol_util FROM conformed
