{layers}
SELECT 'loan_amnt' AS column_name, min(CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END) AS min_number, max(CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'funded_amnt' AS column_name, min(CASE WHEN NOT isnan(funded_amnt) THEN funded_amnt END) AS min_number, max(CASE WHEN NOT isnan(funded_amnt) THEN funded_amnt END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'int_rate' AS column_name, min(CASE WHEN NOT isnan(int_rate) THEN int_rate END) AS min_number, max(CASE WHEN NOT isnan(int_rate) THEN int_rate END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'installment' AS column_name, min(CASE WHEN NOT isnan(installment) THEN installment END) AS min_number, max(CASE WHEN NOT isnan(installment) THEN installment END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'annual_inc' AS column_name, min(CASE WHEN NOT isnan(annual_inc) THEN annual_inc END) AS min_number, max(CASE WHEN NOT isnan(annual_inc) THEN annual_inc END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'dti' AS column_name, min(CASE WHEN NOT isnan(dti) THEN dti END) AS min_number, max(CASE WHEN NOT isnan(dti) THEN dti END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'out_prncp' AS column_name, min(CASE WHEN NOT isnan(out_prncp) THEN out_prncp END) AS min_number, max(CASE WHEN NOT isnan(out_prncp) THEN out_prncp END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'total_pymnt' AS column_name, min(CASE WHEN NOT isnan(total_pymnt) THEN total_pymnt END) AS min_number, max(CASE WHEN NOT isnan(total_pymnt) THEN total_pymnt END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'total_rec_prncp' AS column_name, min(CASE WHEN NOT isnan(total_rec_prncp) THEN total_rec_prncp END) AS min_number, max(CASE WHEN NOT isnan(total_rec_prncp) THEN total_rec_prncp END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'total_rec_int' AS column_name, min(CASE WHEN NOT isnan(total_rec_int) THEN total_rec_int END) AS min_number, max(CASE WHEN NOT isnan(total_rec_int) THEN total_rec_int END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'total_rec_late_fee' AS column_name, min(CASE WHEN NOT isnan(total_rec_late_fee) THEN total_rec_late_fee END) AS min_number, max(CASE WHEN NOT isnan(total_rec_late_fee) THEN total_rec_late_fee END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'recoveries' AS column_name, min(CASE WHEN NOT isnan(recoveries) THEN recoveries END) AS min_number, max(CASE WHEN NOT isnan(recoveries) THEN recoveries END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'fico_range_low' AS column_name, min(CASE WHEN NOT isnan(fico_range_low) THEN fico_range_low END) AS min_number, max(CASE WHEN NOT isnan(fico_range_low) THEN fico_range_low END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'fico_range_high' AS column_name, min(CASE WHEN NOT isnan(fico_range_high) THEN fico_range_high END) AS min_number, max(CASE WHEN NOT isnan(fico_range_high) THEN fico_range_high END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'revol_util' AS column_name, min(CASE WHEN NOT isnan(revol_util) THEN revol_util END) AS min_number, max(CASE WHEN NOT isnan(revol_util) THEN revol_util END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'annual_inc_clean' AS column_name, min(CASE WHEN NOT isnan(annual_inc_clean) THEN annual_inc_clean END) AS min_number, max(CASE WHEN NOT isnan(annual_inc_clean) THEN annual_inc_clean END) AS max_number, NULL::DATE AS min_date, NULL::DATE AS max_date FROM silver
UNION ALL
SELECT 'term_months', min(term_months)::DOUBLE, max(term_months)::DOUBLE, NULL::DATE, NULL::DATE FROM silver
UNION ALL
SELECT 'emp_length_years', min(emp_length_years)::DOUBLE, max(emp_length_years)::DOUBLE, NULL::DATE, NULL::DATE FROM silver
UNION ALL
SELECT 'issue_d_parsed', NULL::DOUBLE, NULL::DOUBLE, min(issue_d_parsed), max(issue_d_parsed) FROM silver
UNION ALL
SELECT 'last_pymnt_d_parsed', NULL::DOUBLE, NULL::DOUBLE, min(last_pymnt_d_parsed), max(last_pymnt_d_parsed) FROM silver
UNION ALL
SELECT 'earliest_cr_line_parsed', NULL::DOUBLE, NULL::DOUBLE, min(earliest_cr_line_parsed), max(earliest_cr_line_parsed) FROM silver
