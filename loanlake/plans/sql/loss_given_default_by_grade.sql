{layers}
, agg AS (
  SELECT grade, year(issue_d_parsed) AS issue_year, count(*) AS loans,
         sum(CAST(funded_amnt AS DECIMAL(28,2)) - CAST(total_rec_prncp AS DECIMAL(28,2))) AS exposure,
         sum(CAST(recoveries AS DECIMAL(28,2))) AS rec,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_delta d WHERE d.id = s.id AND d.recoveries > s.recoveries)) AS recovering
  FROM silver s WHERE delinquency_bucket = 'charged_off' GROUP BY 1, 2
)
SELECT grade, issue_year::INTEGER AS issue_year, loans::BIGINT AS charged_off_loans, exposure::DOUBLE AS exposure,
       rec::DOUBLE AS recoveries, (exposure - rec)::DOUBLE AS net_loss,
       (exposure - rec)::DOUBLE / nullif(exposure::DOUBLE, 0) AS loss_given_default, recovering::BIGINT AS recovering_loans
FROM agg
