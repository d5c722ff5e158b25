WITH expected(column_name) AS (VALUES ('id'), ('loan_amnt'), ('funded_amnt'), ('term'), ('int_rate'), ('installment'), ('grade'), ('sub_grade'), ('emp_title'), ('emp_length'), ('home_ownership'), ('annual_inc'), ('verification_status'), ('dti'), ('application_type'), ('purpose'), ('title'), ('zip_code'), ('addr_state'), ('issue_d'), ('last_pymnt_d'), ('earliest_cr_line'), ('loan_status'), ('pymnt_plan'), ('out_prncp'), ('total_pymnt'), ('total_rec_prncp'), ('total_rec_int'), ('total_rec_late_fee'), ('recoveries'), ('fico_range_low'), ('fico_range_high'), ('revol_util')),
delivered AS (
  SELECT table_name AS source, column_name, ordinal_position::INTEGER AS col_position
  FROM information_schema.columns
  WHERE table_name IN ('loan_extract', 'loan_delta')
),
sources(source) AS (VALUES ('loan_extract'), ('loan_delta'))
SELECT d.source, d.column_name,
       CASE WHEN e.column_name IS NULL THEN 'extra' ELSE 'kept' END AS status,
       d.col_position
FROM delivered d LEFT JOIN expected e ON d.column_name = e.column_name
UNION ALL
SELECT s.source, e.column_name, 'missing', NULL::INTEGER
FROM sources s, expected e
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.source = s.source AND d.column_name = e.column_name)
