{layers}
, co AS (SELECT * FROM silver WHERE delinquency_bucket = 'charged_off'),
agg AS (
  SELECT 'total' AS scope, NULL::VARCHAR AS grade, count(*) AS n, sum(CAST(recoveries AS DECIMAL(28,2))) AS rec,
         sum(CAST(funded_amnt AS DECIMAL(28,2)) - CAST(total_rec_prncp AS DECIMAL(28,2))) AS exposure
  FROM co
  UNION ALL
  SELECT 'grade', grade, count(*), sum(CAST(recoveries AS DECIMAL(28,2))), sum(CAST(funded_amnt AS DECIMAL(28,2)) - CAST(total_rec_prncp AS DECIMAL(28,2)))
  FROM co GROUP BY grade
)
SELECT scope, grade, n::BIGINT AS charged_off_loans, rec::DOUBLE AS recoveries, exposure::DOUBLE AS exposure,
       rec::DOUBLE / nullif(exposure::DOUBLE, 0) AS recovery_rate
FROM agg
