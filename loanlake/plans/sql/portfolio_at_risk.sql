{layers}
, opened AS (SELECT * FROM silver WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off'),
agg AS (
  SELECT 'total' AS scope, NULL::VARCHAR AS addr_state, count(*) AS n, sum(CAST(out_prncp AS DECIMAL(28,2))) AS op,
         coalesce(sum(CAST(out_prncp AS DECIMAL(28,2))) FILTER (WHERE delinquency_bucket IN ('late_late', 'default')), 0) AS l30,
         coalesce(sum(CAST(out_prncp AS DECIMAL(28,2))) FILTER (WHERE delinquency_bucket IN ('late_early', 'late_late', 'default')), 0) AS l15
  FROM opened
  UNION ALL
  SELECT 'state', addr_state, count(*), sum(CAST(out_prncp AS DECIMAL(28,2))),
         coalesce(sum(CAST(out_prncp AS DECIMAL(28,2))) FILTER (WHERE delinquency_bucket IN ('late_late', 'default')), 0),
         coalesce(sum(CAST(out_prncp AS DECIMAL(28,2))) FILTER (WHERE delinquency_bucket IN ('late_early', 'late_late', 'default')), 0)
  FROM opened GROUP BY addr_state
)
SELECT scope, addr_state, n::BIGINT AS open_loans, op::DOUBLE AS open_principal,
       l30::DOUBLE / nullif(op::DOUBLE, 0) AS par_30, l15::DOUBLE / nullif(op::DOUBLE, 0) AS par_15
FROM agg
