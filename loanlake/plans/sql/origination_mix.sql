{layers}
, per_value AS (
  SELECT 'grade' AS dimension, issue_d_parsed AS issue_month, grade AS value_text, count(*) AS loans, sum(CAST(loan_amnt AS DECIMAL(28,2))) AS volume FROM silver GROUP BY ALL
  UNION ALL
  SELECT 'purpose' AS dimension, issue_d_parsed AS issue_month, purpose AS value_text, count(*) AS loans, sum(CAST(loan_amnt AS DECIMAL(28,2))) AS volume FROM silver GROUP BY ALL
  UNION ALL
  SELECT 'addr_state' AS dimension, issue_d_parsed AS issue_month, addr_state AS value_text, count(*) AS loans, sum(CAST(loan_amnt AS DECIMAL(28,2))) AS volume FROM silver GROUP BY ALL
)
SELECT dimension, issue_month, value_text, loans::BIGINT AS loans, volume::DOUBLE AS volume,
       volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY dimension, issue_month)::DOUBLE, 0) AS share
FROM per_value
