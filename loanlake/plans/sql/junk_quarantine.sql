SELECT 'loan_extract' AS source, id,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'not_digits' END AS reason,
       loan_amnt, issue_d, loan_status,
       'loan_extract.parquet' AS _source_file, 'ingest-2019-03' AS _batch_id
FROM loan_extract
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]+')
UNION ALL
SELECT 'loan_delta', id,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'not_digits' END,
       loan_amnt, issue_d, loan_status,
       'loan_delta.parquet', 'ingest-2019-04'
FROM loan_delta
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]+')
