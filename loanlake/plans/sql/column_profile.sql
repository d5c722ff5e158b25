{layers}
, cells AS (
  SELECT column_name, v
  FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(loan_amnt AS VARCHAR) AS loan_amnt, CAST(funded_amnt AS VARCHAR) AS funded_amnt, CAST(term AS VARCHAR) AS term, CAST(int_rate AS VARCHAR) AS int_rate, CAST(installment AS VARCHAR) AS installment, CAST(grade AS VARCHAR) AS grade, CAST(sub_grade AS VARCHAR) AS sub_grade, CAST(emp_title AS VARCHAR) AS emp_title, CAST(emp_length AS VARCHAR) AS emp_length, CAST(home_ownership AS VARCHAR) AS home_ownership, CAST(annual_inc AS VARCHAR) AS annual_inc, CAST(verification_status AS VARCHAR) AS verification_status, CAST(dti AS VARCHAR) AS dti, CAST(application_type AS VARCHAR) AS application_type, CAST(purpose AS VARCHAR) AS purpose, CAST(title AS VARCHAR) AS title, CAST(zip_code AS VARCHAR) AS zip_code, CAST(addr_state AS VARCHAR) AS addr_state, CAST(issue_d AS VARCHAR) AS issue_d, CAST(last_pymnt_d AS VARCHAR) AS last_pymnt_d, CAST(earliest_cr_line AS VARCHAR) AS earliest_cr_line, CAST(loan_status AS VARCHAR) AS loan_status, CAST(pymnt_plan AS VARCHAR) AS pymnt_plan, CAST(out_prncp AS VARCHAR) AS out_prncp, CAST(total_pymnt AS VARCHAR) AS total_pymnt, CAST(total_rec_prncp AS VARCHAR) AS total_rec_prncp, CAST(total_rec_int AS VARCHAR) AS total_rec_int, CAST(total_rec_late_fee AS VARCHAR) AS total_rec_late_fee, CAST(recoveries AS VARCHAR) AS recoveries, CAST(fico_range_low AS VARCHAR) AS fico_range_low, CAST(fico_range_high AS VARCHAR) AS fico_range_high, CAST(revol_util AS VARCHAR) AS revol_util, CAST(_ingested_at AS VARCHAR) AS _ingested_at, CAST(_source_file AS VARCHAR) AS _source_file, CAST(_batch_id AS VARCHAR) AS _batch_id, CAST(issue_year AS VARCHAR) AS issue_year FROM bronze)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
types(column_name, data_type) AS (VALUES ('id', 'string'), ('loan_amnt', 'double'), ('funded_amnt', 'double'), ('term', 'string'), ('int_rate', 'double'), ('installment', 'double'), ('grade', 'string'), ('sub_grade', 'string'), ('emp_title', 'string'), ('emp_length', 'string'), ('home_ownership', 'string'), ('annual_inc', 'double'), ('verification_status', 'string'), ('dti', 'double'), ('application_type', 'string'), ('purpose', 'string'), ('title', 'string'), ('zip_code', 'string'), ('addr_state', 'string'), ('issue_d', 'string'), ('last_pymnt_d', 'string'), ('earliest_cr_line', 'string'), ('loan_status', 'string'), ('pymnt_plan', 'string'), ('out_prncp', 'double'), ('total_pymnt', 'double'), ('total_rec_prncp', 'double'), ('total_rec_int', 'double'), ('total_rec_late_fee', 'double'), ('recoveries', 'double'), ('fico_range_low', 'double'), ('fico_range_high', 'double'), ('revol_util', 'double'), ('_ingested_at', 'timestamp'), ('_source_file', 'string'), ('_batch_id', 'string'), ('issue_year', 'string'))
SELECT c.column_name, t.data_type,
       count(*)::BIGINT AS row_count,
       (count(*) - count(v))::BIGINT AS null_count,
       (count(*) - count(v))::DOUBLE / nullif(count(*), 0) AS null_fraction,
       count(DISTINCT v)::BIGINT AS distinct_non_null
FROM cells c JOIN types t ON t.column_name = c.column_name
GROUP BY c.column_name, t.data_type
