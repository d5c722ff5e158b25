{layers}
, agg AS (
  SELECT year(issue_d_parsed) AS issue_year, count(*) AS loans, sum(CAST(funded_amnt AS DECIMAL(28,2))) AS funded,
         count(*) FILTER (WHERE delinquency_bucket = 'charged_off') AS co,
         sum(CAST(funded_amnt AS DECIMAL(28,2)) - CAST(total_rec_prncp AS DECIMAL(28,2))) FILTER (WHERE delinquency_bucket = 'charged_off') AS gross,
         sum(CAST(recoveries AS DECIMAL(28,2))) FILTER (WHERE delinquency_bucket = 'charged_off') AS rec
  FROM silver GROUP BY ALL
)
SELECT issue_year::INTEGER AS issue_year, loans::BIGINT AS loans, funded::DOUBLE AS funded,
       co::BIGINT AS charged_off_loans, gross::DOUBLE AS gross_loss, rec::DOUBLE AS recoveries,
       (gross - rec)::DOUBLE AS net_loss, (gross - rec)::DOUBLE / nullif(funded::DOUBLE, 0) AS net_loss_rate
FROM agg
