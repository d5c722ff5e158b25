SELECT
  source,
  rows_read,
  rows_kept,
  rows_read - rows_kept AS rows_discarded
FROM (
  SELECT 'loan_extract' AS source,
         count(*)::BIGINT AS rows_read,
         (count(*) FILTER (WHERE regexp_full_match(id, '[0-9]+')))::BIGINT AS rows_kept
  FROM loan_extract
  UNION ALL
  SELECT 'loan_delta',
         count(*)::BIGINT,
         (count(*) FILTER (WHERE regexp_full_match(id, '[0-9]+')))::BIGINT
  FROM loan_delta
)
