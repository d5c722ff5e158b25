{layers}
, states AS (
  SELECT DATE '2019-03-01' AS snapshot, * FROM silver
  UNION ALL SELECT DATE '2019-04-01', * FROM silver_delta
),
last AS (
  SELECT id, snapshot, loan_status_normalized, last_pymnt_d_parsed, out_prncp, total_pymnt, recoveries
  FROM states
  QUALIFY row_number() OVER (PARTITION BY id, snapshot ORDER BY last_pymnt_d_parsed DESC NULLS LAST, total_pymnt DESC NULLS LAST,
    recoveries DESC NULLS LAST, out_prncp ASC NULLS LAST, loan_status_normalized ASC NULLS LAST) = 1
),
pairs AS (
  SELECT *, (loan_status_normalized, last_pymnt_d_parsed, out_prncp, total_pymnt, recoveries) AS state,
    lag(state) OVER w AS before, row_number() OVER w AS n
  FROM last WINDOW w AS (PARTITION BY id ORDER BY snapshot)
),
opened AS (SELECT * FROM pairs WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT id, snapshot AS valid_from, lead(snapshot) OVER w AS valid_to, lead(snapshot) OVER w IS NULL AS is_current,
  loan_status_normalized, last_pymnt_d_parsed, out_prncp, total_pymnt, recoveries
FROM opened WINDOW w AS (PARTITION BY id ORDER BY snapshot)
