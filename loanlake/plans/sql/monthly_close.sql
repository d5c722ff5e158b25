{layers}
, incoming AS (SELECT DISTINCT * FROM silver_delta),
merged_in AS (SELECT * FROM incoming WHERE id IN (SELECT id FROM incoming GROUP BY id HAVING count(*) = 1)),
merged AS (
  SELECT * FROM silver WHERE id NOT IN (SELECT id FROM merged_in)
  UNION ALL SELECT * FROM merged_in
),
sides AS (SELECT 'before' AS side, * FROM silver UNION ALL SELECT 'after', * FROM merged),
scoped AS (SELECT 'total' AS scope, * REPLACE (NULL::VARCHAR AS grade) FROM sides UNION ALL SELECT 'grade', * FROM sides),
figures AS (
  SELECT scope, grade, side, count(*) AS loans,
    coalesce(sum(out_prncp::DECIMAL(28,2)) FILTER (WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off'), 0) AS principal,
    coalesce(sum(out_prncp::DECIMAL(28,2)) FILTER (WHERE out_prncp > 0 AND delinquency_bucket IN ('late_late', 'default')), 0) AS late,
    sum(recoveries::DECIMAL(28,2)) FILTER (WHERE delinquency_bucket = 'charged_off') AS recovered,
    sum(funded_amnt::DECIMAL(28,2) - total_rec_prncp::DECIMAL(28,2)) FILTER (WHERE delinquency_bucket = 'charged_off') AS exposure
  FROM scoped GROUP BY ALL
),
groups AS (SELECT DISTINCT scope, grade FROM figures)
SELECT g.scope, g.grade,
  coalesce(b.loans, 0)::BIGINT AS loans_before, coalesce(a.loans, 0)::BIGINT AS loans_after,
  coalesce(b.principal, 0)::DOUBLE AS open_principal_before, coalesce(a.principal, 0)::DOUBLE AS open_principal_after,
  b.late::DOUBLE / nullif(b.principal::DOUBLE, 0) AS par_30_before, a.late::DOUBLE / nullif(a.principal::DOUBLE, 0) AS par_30_after,
  b.recovered::DOUBLE / nullif(b.exposure::DOUBLE, 0) AS recovery_rate_before,
  a.recovered::DOUBLE / nullif(a.exposure::DOUBLE, 0) AS recovery_rate_after
FROM groups g
LEFT JOIN figures b ON b.side = 'before' AND b.scope = g.scope AND b.grade IS NOT DISTINCT FROM g.grade
LEFT JOIN figures a ON a.side = 'after' AND a.scope = g.scope AND a.grade IS NOT DISTINCT FROM g.grade
