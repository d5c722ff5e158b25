SELECT source, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows
FROM (
  SELECT 'loan_extract' AS source,
         (SELECT count(*) FROM loan_extract)::BIGINT AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_extract))::BIGINT AS distinct_rows
  UNION ALL
  SELECT 'loan_delta',
         (SELECT count(*) FROM loan_delta)::BIGINT,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_delta))::BIGINT
)
