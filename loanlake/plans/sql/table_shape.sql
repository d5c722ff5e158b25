{layers}
, raw_cols AS (
  SELECT column_name, ordinal_position::INTEGER AS col_position, CASE lower(data_type) WHEN 'varchar' THEN 'string' WHEN 'double' THEN 'double' WHEN 'timestamp' THEN 'timestamp' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'loan_extract'
),
bronze_cols(column_name, col_position, data_type) AS (VALUES ('id', 1, 'string'), ('loan_amnt', 2, 'double'), ('funded_amnt', 3, 'double'), ('term', 4, 'string'), ('int_rate', 5, 'double'), ('installment', 6, 'double'), ('grade', 7, 'string'), ('sub_grade', 8, 'string'), ('emp_title', 9, 'string'), ('emp_length', 10, 'string'), ('home_ownership', 11, 'string'), ('annual_inc', 12, 'double'), ('verification_status', 13, 'string'), ('dti', 14, 'double'), ('application_type', 15, 'string'), ('purpose', 16, 'string'), ('title', 17, 'string'), ('zip_code', 18, 'string'), ('addr_state', 19, 'string'), ('issue_d', 20, 'string'), ('last_pymnt_d', 21, 'string'), ('earliest_cr_line', 22, 'string'), ('loan_status', 23, 'string'), ('pymnt_plan', 24, 'string'), ('out_prncp', 25, 'double'), ('total_pymnt', 26, 'double'), ('total_rec_prncp', 27, 'double'), ('total_rec_int', 28, 'double'), ('total_rec_late_fee', 29, 'double'), ('recoveries', 30, 'double'), ('fico_range_low', 31, 'double'), ('fico_range_high', 32, 'double'), ('revol_util', 33, 'double'), ('_ingested_at', 34, 'timestamp'), ('_source_file', 35, 'string'), ('_batch_id', 36, 'string'), ('issue_year', 37, 'string'))
SELECT 'loan_extract' AS table_name, column_name, col_position, data_type,
       (SELECT count(*) FROM loan_extract)::BIGINT AS row_count,
       (SELECT count(*) FROM raw_cols)::INTEGER AS column_count
FROM raw_cols
UNION ALL
SELECT 'bronze', column_name, col_position::INTEGER, data_type,
       (SELECT count(*) FROM bronze)::BIGINT, 37
FROM bronze_cols
