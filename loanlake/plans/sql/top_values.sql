WITH counts AS (
  SELECT issue_d AS value_text, count(*)::BIGINT AS row_count
  FROM loan_extract WHERE regexp_full_match(id, '[0-9]+') GROUP BY issue_d
)
SELECT value_text, row_count,
       (row_number() OVER (ORDER BY row_count DESC, value_text ASC NULLS LAST))::INTEGER AS rank_no
FROM counts
ORDER BY row_count DESC, value_text ASC NULLS LAST
LIMIT 10
