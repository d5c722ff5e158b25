{layers}
, bronze_cells AS (
  SELECT 'bronze' AS layer, column_name, v
  FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(loan_amnt AS VARCHAR) AS loan_amnt, CAST(funded_amnt AS VARCHAR) AS funded_amnt, CAST(term AS VARCHAR) AS term, CAST(int_rate AS VARCHAR) AS int_rate, CAST(installment AS VARCHAR) AS installment, CAST(grade AS VARCHAR) AS grade, CAST(sub_grade AS VARCHAR) AS sub_grade, CAST(emp_title AS VARCHAR) AS emp_title, CAST(emp_length AS VARCHAR) AS emp_length, CAST(home_ownership AS VARCHAR) AS home_ownership, CAST(annual_inc AS VARCHAR) AS annual_inc, CAST(verification_status AS VARCHAR) AS verification_status, CAST(dti AS VARCHAR) AS dti, CAST(application_type AS VARCHAR) AS application_type, CAST(purpose AS VARCHAR) AS purpose, CAST(title AS VARCHAR) AS title, CAST(zip_code AS VARCHAR) AS zip_code, CAST(addr_state AS VARCHAR) AS addr_state, CAST(issue_d AS VARCHAR) AS issue_d, CAST(last_pymnt_d AS VARCHAR) AS last_pymnt_d, CAST(earliest_cr_line AS VARCHAR) AS earliest_cr_line, CAST(loan_status AS VARCHAR) AS loan_status, CAST(pymnt_plan AS VARCHAR) AS pymnt_plan, CAST(out_prncp AS VARCHAR) AS out_prncp, CAST(total_pymnt AS VARCHAR) AS total_pymnt, CAST(total_rec_prncp AS VARCHAR) AS total_rec_prncp, CAST(total_rec_int AS VARCHAR) AS total_rec_int, CAST(total_rec_late_fee AS VARCHAR) AS total_rec_late_fee, CAST(recoveries AS VARCHAR) AS recoveries, CAST(fico_range_low AS VARCHAR) AS fico_range_low, CAST(fico_range_high AS VARCHAR) AS fico_range_high, CAST(revol_util AS VARCHAR) AS revol_util, CAST(_ingested_at AS VARCHAR) AS _ingested_at, CAST(_source_file AS VARCHAR) AS _source_file, CAST(_batch_id AS VARCHAR) AS _batch_id, CAST(issue_year AS VARCHAR) AS issue_year FROM bronze)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
silver_cells AS (
  SELECT 'silver' AS layer, column_name, v
  FROM (SELECT CAST(id AS VARCHAR) AS id, CAST(loan_amnt AS VARCHAR) AS loan_amnt, CAST(funded_amnt AS VARCHAR) AS funded_amnt, CAST(term AS VARCHAR) AS term, CAST(int_rate AS VARCHAR) AS int_rate, CAST(installment AS VARCHAR) AS installment, CAST(grade AS VARCHAR) AS grade, CAST(sub_grade AS VARCHAR) AS sub_grade, CAST(emp_title AS VARCHAR) AS emp_title, CAST(emp_length AS VARCHAR) AS emp_length, CAST(home_ownership AS VARCHAR) AS home_ownership, CAST(annual_inc AS VARCHAR) AS annual_inc, CAST(verification_status AS VARCHAR) AS verification_status, CAST(dti AS VARCHAR) AS dti, CAST(application_type AS VARCHAR) AS application_type, CAST(purpose AS VARCHAR) AS purpose, CAST(title AS VARCHAR) AS title, CAST(zip_code AS VARCHAR) AS zip_code, CAST(addr_state AS VARCHAR) AS addr_state, CAST(issue_d AS VARCHAR) AS issue_d, CAST(last_pymnt_d AS VARCHAR) AS last_pymnt_d, CAST(earliest_cr_line AS VARCHAR) AS earliest_cr_line, CAST(loan_status AS VARCHAR) AS loan_status, CAST(pymnt_plan AS VARCHAR) AS pymnt_plan, CAST(out_prncp AS VARCHAR) AS out_prncp, CAST(total_pymnt AS VARCHAR) AS total_pymnt, CAST(total_rec_prncp AS VARCHAR) AS total_rec_prncp, CAST(total_rec_int AS VARCHAR) AS total_rec_int, CAST(total_rec_late_fee AS VARCHAR) AS total_rec_late_fee, CAST(recoveries AS VARCHAR) AS recoveries, CAST(fico_range_low AS VARCHAR) AS fico_range_low, CAST(fico_range_high AS VARCHAR) AS fico_range_high, CAST(revol_util AS VARCHAR) AS revol_util, CAST(_ingested_at AS VARCHAR) AS _ingested_at, CAST(_source_file AS VARCHAR) AS _source_file, CAST(_batch_id AS VARCHAR) AS _batch_id, CAST(issue_year AS VARCHAR) AS issue_year, CAST(issue_d_parsed AS VARCHAR) AS issue_d_parsed, CAST(last_pymnt_d_parsed AS VARCHAR) AS last_pymnt_d_parsed, CAST(earliest_cr_line_parsed AS VARCHAR) AS earliest_cr_line_parsed, CAST(term_months AS VARCHAR) AS term_months, CAST(emp_length_years AS VARCHAR) AS emp_length_years, CAST(loan_status_normalized AS VARCHAR) AS loan_status_normalized, CAST(delinquency_bucket AS VARCHAR) AS delinquency_bucket, CAST(is_income_outlier AS VARCHAR) AS is_income_outlier, CAST(annual_inc_clean AS VARCHAR) AS annual_inc_clean, CAST(_silver_processed_at AS VARCHAR) AS _silver_processed_at, CAST(_silver_batch_id AS VARCHAR) AS _silver_batch_id FROM silver)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
cells AS (SELECT * FROM bronze_cells UNION ALL SELECT * FROM silver_cells),
layer_rows AS (
  SELECT 'bronze' AS layer, count(*) AS n FROM bronze
  UNION ALL SELECT 'silver', count(*) FROM silver
),
judged AS (
  SELECT r.rule_id,
    CASE r.rule_kind
      WHEN 'not_null' THEN count(*) FILTER (WHERE c.v IS NULL)
      WHEN 'unique' THEN count(c.v) - count(DISTINCT c.v)
      WHEN 'pattern' THEN count(*) FILTER (WHERE c.v IS NOT NULL AND NOT regexp_full_match(c.v, r.pattern))
      WHEN 'accepted_values' THEN count(*) FILTER (WHERE c.v IS NOT NULL AND NOT list_contains(r.accepted_values, c.v))
      WHEN 'range' THEN count(*) FILTER (WHERE c.v IS NOT NULL AND (isnan(TRY_CAST(c.v AS DOUBLE))
                         OR TRY_CAST(c.v AS DOUBLE) < r.min_value OR TRY_CAST(c.v AS DOUBLE) > r.max_value))
    END AS violations
  FROM quality_rules r JOIN cells c ON c.layer = r.layer AND c.column_name = r.column_name
  GROUP BY r.rule_id, r.rule_kind, r.pattern, r.accepted_values, r.min_value, r.max_value
)
SELECT r.rule_id, r.column_name, r.rule_kind, r.severity, l.n::BIGINT AS checked_rows,
       j.violations::BIGINT AS violations, j.violations = 0 AS passed
FROM quality_rules r JOIN judged j ON j.rule_id = r.rule_id JOIN layer_rows l ON l.layer = r.layer
