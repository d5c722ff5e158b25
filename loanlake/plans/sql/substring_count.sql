SELECT 'int_rate' AS column_name, '%' AS needle, (count(*) FILTER (WHERE contains(int_rate, '%')))::BIGINT AS rows_containing FROM loan_extract
UNION ALL
SELECT 'revol_util' AS column_name, '%' AS needle, (count(*) FILTER (WHERE contains(revol_util, '%')))::BIGINT AS rows_containing FROM loan_extract
