{layers}
, agg AS (
  SELECT addr_state, count(*) AS n, sum(CAST(out_prncp AS DECIMAL(28,2))) AS op
  FROM silver WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off' GROUP BY addr_state
)
SELECT addr_state, n::BIGINT AS open_loans, op::DOUBLE AS open_principal,
       op::DOUBLE / nullif((sum(op) OVER ())::DOUBLE, 0) AS principal_share,
       (row_number() OVER (ORDER BY op DESC, addr_state ASC NULLS LAST))::INTEGER AS rank_no
FROM agg
