-- Bronze and silver rows of both deliveries, as the ingest and clean jobs
-- derive them with the fixed run stamps of the table-level queries.
WITH conformed AS (
  SELECT
    id,
    CASE WHEN regexp_full_match(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS loan_amnt,
    CASE WHEN regexp_full_match(regexp_replace(funded_amnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(funded_amnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS funded_amnt,
    term,
    CASE WHEN regexp_full_match(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS int_rate,
    CASE WHEN regexp_full_match(regexp_replace(installment, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(installment, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS installment,
    grade,
    sub_grade,
    emp_title,
    emp_length,
    home_ownership,
    CASE WHEN regexp_full_match(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS annual_inc,
    verification_status,
    CASE WHEN regexp_full_match(regexp_replace(dti, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(dti, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dti,
    application_type,
    purpose,
    title,
    zip_code,
    addr_state,
    issue_d,
    last_pymnt_d,
    earliest_cr_line,
    loan_status,
    pymnt_plan,
    CASE WHEN regexp_full_match(regexp_replace(out_prncp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(out_prncp, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS out_prncp,
    CASE WHEN regexp_full_match(regexp_replace(total_pymnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_pymnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_pymnt,
    CASE WHEN regexp_full_match(regexp_replace(total_rec_prncp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_rec_prncp, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_rec_prncp,
    CASE WHEN regexp_full_match(regexp_replace(total_rec_int, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_rec_int, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_rec_int,
    CASE WHEN regexp_full_match(regexp_replace(total_rec_late_fee, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_rec_late_fee, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_rec_late_fee,
    CASE WHEN regexp_full_match(regexp_replace(recoveries, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(recoveries, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS recoveries,
    CASE WHEN regexp_full_match(regexp_replace(fico_range_low, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(fico_range_low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fico_range_low,
    CASE WHEN regexp_full_match(regexp_replace(fico_range_high, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(fico_range_high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fico_range_high,
    CASE WHEN regexp_full_match(regexp_replace(revol_util, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(revol_util, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS revol_util
  FROM loan_extract
),
bronze AS (
  SELECT
    *,
    TIMESTAMP '2019-03-31 06:00:00' AS _ingested_at,
    'loan_extract.parquet' AS _source_file,
    'ingest-2019-03' AS _batch_id,
    CASE WHEN length(issue_d) >= 4 THEN right(issue_d, 4) ELSE 'unknown' END AS issue_year
  FROM conformed
  WHERE regexp_full_match(id, '[0-9]+')
),
conformed_delta AS (
  SELECT
    id,
    CASE WHEN regexp_full_match(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS loan_amnt,
    CASE WHEN regexp_full_match(regexp_replace(funded_amnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(funded_amnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS funded_amnt,
    term,
    CASE WHEN regexp_full_match(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS int_rate,
    CASE WHEN regexp_full_match(regexp_replace(installment, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(installment, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS installment,
    grade,
    sub_grade,
    emp_title,
    emp_length,
    home_ownership,
    CASE WHEN regexp_full_match(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS annual_inc,
    verification_status,
    CASE WHEN regexp_full_match(regexp_replace(dti, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(dti, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dti,
    application_type,
    purpose,
    title,
    zip_code,
    addr_state,
    issue_d,
    last_pymnt_d,
    earliest_cr_line,
    loan_status,
    pymnt_plan,
    CASE WHEN regexp_full_match(regexp_replace(out_prncp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(out_prncp, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS out_prncp,
    CASE WHEN regexp_full_match(regexp_replace(total_pymnt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_pymnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_pymnt,
    CASE WHEN regexp_full_match(regexp_replace(total_rec_prncp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_rec_prncp, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_rec_prncp,
    CASE WHEN regexp_full_match(regexp_replace(total_rec_int, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_rec_int, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_rec_int,
    CASE WHEN regexp_full_match(regexp_replace(total_rec_late_fee, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(total_rec_late_fee, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_rec_late_fee,
    CASE WHEN regexp_full_match(regexp_replace(recoveries, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(recoveries, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS recoveries,
    CASE WHEN regexp_full_match(regexp_replace(fico_range_low, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(fico_range_low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fico_range_low,
    CASE WHEN regexp_full_match(regexp_replace(fico_range_high, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(fico_range_high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fico_range_high,
    CASE WHEN regexp_full_match(regexp_replace(revol_util, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(regexp_replace(revol_util, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS revol_util
  FROM loan_delta
),
bronze_delta AS (
  SELECT
    *,
    TIMESTAMP '2019-04-30 06:00:00' AS _ingested_at,
    'loan_delta.parquet' AS _source_file,
    'ingest-2019-04' AS _batch_id,
    CASE WHEN length(issue_d) >= 4 THEN right(issue_d, 4) ELSE 'unknown' END AS issue_year
  FROM conformed_delta
  WHERE regexp_full_match(id, '[0-9]+')
),
silver_wide AS (
  SELECT
    *,
    CASE
      WHEN loan_status_normalized IN ('Current', 'Fully Paid', 'In Grace Period') THEN 'current'
      WHEN loan_status_normalized = 'Late (16-30 days)' THEN 'late_early'
      WHEN loan_status_normalized = 'Late (31-120 days)' THEN 'late_late'
      WHEN loan_status_normalized = 'Default' THEN 'default'
      WHEN loan_status_normalized = 'Charged Off' THEN 'charged_off'
      ELSE 'unknown'
    END AS delinquency_bucket,
    annual_inc > 10000000 AS is_income_outlier,
    CASE WHEN annual_inc <= 10000000 THEN annual_inc END AS annual_inc_clean,
    TIMESTAMP '2019-03-31 07:00:00' AS _silver_processed_at,
    'clean-2019-03' AS _silver_batch_id
  FROM (
    SELECT
      *,
      CASE WHEN regexp_full_match(issue_d, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN make_date(CAST(right(issue_d, 4) AS INTEGER), (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(issue_d, 3))) + 2) // 3, 1) END AS issue_d_parsed,
      CASE WHEN regexp_full_match(last_pymnt_d, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN make_date(CAST(right(last_pymnt_d, 4) AS INTEGER), (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(last_pymnt_d, 3))) + 2) // 3, 1) END AS last_pymnt_d_parsed,
      CASE WHEN regexp_full_match(earliest_cr_line, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN make_date(CAST(right(earliest_cr_line, 4) AS INTEGER), (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(earliest_cr_line, 3))) + 2) // 3, 1) END AS earliest_cr_line_parsed,
      TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS term_months,
      CASE WHEN emp_length = '< 1 year' THEN 0
           ELSE TRY_CAST(regexp_extract(emp_length, '([0-9]+)', 1) AS INTEGER) END AS emp_length_years,
      CASE loan_status
        WHEN 'Does not meet the credit policy. Status:Fully Paid' THEN 'Fully Paid'
        WHEN 'Does not meet the credit policy. Status:Charged Off' THEN 'Charged Off'
        ELSE loan_status
      END AS loan_status_normalized
    FROM bronze
  )
),
silver_delta_wide AS (
  SELECT
    *,
    CASE
      WHEN loan_status_normalized IN ('Current', 'Fully Paid', 'In Grace Period') THEN 'current'
      WHEN loan_status_normalized = 'Late (16-30 days)' THEN 'late_early'
      WHEN loan_status_normalized = 'Late (31-120 days)' THEN 'late_late'
      WHEN loan_status_normalized = 'Default' THEN 'default'
      WHEN loan_status_normalized = 'Charged Off' THEN 'charged_off'
      ELSE 'unknown'
    END AS delinquency_bucket,
    annual_inc > 10000000 AS is_income_outlier,
    CASE WHEN annual_inc <= 10000000 THEN annual_inc END AS annual_inc_clean,
    TIMESTAMP '2019-04-30 07:00:00' AS _silver_processed_at,
    'clean-2019-04' AS _silver_batch_id
  FROM (
    SELECT
      *,
      CASE WHEN regexp_full_match(issue_d, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN make_date(CAST(right(issue_d, 4) AS INTEGER), (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(issue_d, 3))) + 2) // 3, 1) END AS issue_d_parsed,
      CASE WHEN regexp_full_match(last_pymnt_d, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN make_date(CAST(right(last_pymnt_d, 4) AS INTEGER), (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(last_pymnt_d, 3))) + 2) // 3, 1) END AS last_pymnt_d_parsed,
      CASE WHEN regexp_full_match(earliest_cr_line, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN make_date(CAST(right(earliest_cr_line, 4) AS INTEGER), (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(earliest_cr_line, 3))) + 2) // 3, 1) END AS earliest_cr_line_parsed,
      TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS term_months,
      CASE WHEN emp_length = '< 1 year' THEN 0
           ELSE TRY_CAST(regexp_extract(emp_length, '([0-9]+)', 1) AS INTEGER) END AS emp_length_years,
      CASE loan_status
        WHEN 'Does not meet the credit policy. Status:Fully Paid' THEN 'Fully Paid'
        WHEN 'Does not meet the credit policy. Status:Charged Off' THEN 'Charged Off'
        ELSE loan_status
      END AS loan_status_normalized
    FROM bronze_delta
  )
),
silver AS (SELECT id, loan_amnt, funded_amnt, term, int_rate, installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, dti, application_type, purpose, title, zip_code, addr_state, issue_d, last_pymnt_d, earliest_cr_line, loan_status, pymnt_plan, out_prncp, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, fico_range_low, fico_range_high, revol_util, _ingested_at, _source_file, _batch_id, issue_year, issue_d_parsed, last_pymnt_d_parsed, earliest_cr_line_parsed, term_months, emp_length_years, loan_status_normalized, delinquency_bucket, is_income_outlier, annual_inc_clean, _silver_processed_at, _silver_batch_id FROM silver_wide),
silver_delta AS (SELECT id, loan_amnt, funded_amnt, term, int_rate, installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, dti, application_type, purpose, title, zip_code, addr_state, issue_d, last_pymnt_d, earliest_cr_line, loan_status, pymnt_plan, out_prncp, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, fico_range_low, fico_range_high, revol_util, _ingested_at, _source_file, _batch_id, issue_year, issue_d_parsed, last_pymnt_d_parsed, earliest_cr_line_parsed, term_months, emp_length_years, loan_status_normalized, delinquency_bucket, is_income_outlier, annual_inc_clean, _silver_processed_at, _silver_batch_id FROM silver_delta_wide)
