{layers}
, as_of AS (SELECT max(last_pymnt_d_parsed) AS d FROM silver)
SELECT delinquency_bucket,
       datediff('month', last_pymnt_d_parsed, (SELECT d FROM as_of))::INTEGER AS months_since_payment,
       count(*)::BIGINT AS loans,
       sum(CAST(out_prncp AS DECIMAL(28,2)))::DOUBLE AS outstanding_principal
FROM silver GROUP BY ALL
