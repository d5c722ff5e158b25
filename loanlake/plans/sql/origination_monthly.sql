{layers}
, monthly AS (
  SELECT issue_d_parsed AS issue_month, count(*) AS loans, sum(CAST(loan_amnt AS DECIMAL(28,2))) AS volume
  FROM silver WHERE issue_d_parsed IS NOT NULL GROUP BY issue_d_parsed
)
SELECT issue_month, loans::BIGINT AS loans, volume::DOUBLE AS volume,
       (sum(loans) OVER (ORDER BY issue_month))::BIGINT AS cumulative_loans,
       (sum(volume) OVER (ORDER BY issue_month))::DOUBLE AS cumulative_volume
FROM monthly
