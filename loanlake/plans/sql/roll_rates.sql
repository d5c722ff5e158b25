{layers}
, p AS (SELECT DISTINCT * FROM silver),
q AS (SELECT DISTINCT * FROM silver_delta),
opened AS (SELECT * FROM p WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off'),
pairs AS (
  SELECT o.delinquency_bucket AS from_bucket,
         CASE WHEN q.id IS NULL THEN 'exited'
              WHEN q.delinquency_bucket = 'current' AND q.out_prncp = 0 THEN 'paid_off'
              ELSE q.delinquency_bucket END AS to_bucket,
         CAST(o.out_prncp AS DECIMAL(28,2)) AS balance
  FROM opened o LEFT JOIN q ON q.id = o.id
),
flows AS (SELECT from_bucket, to_bucket, count(*) AS loans, sum(balance) AS opening_balance FROM pairs GROUP BY ALL)
SELECT from_bucket, to_bucket, loans::BIGINT AS loans, opening_balance::DOUBLE AS opening_balance,
       loans::DOUBLE / nullif(sum(loans) OVER (PARTITION BY from_bucket)::DOUBLE, 0) AS loan_share,
       opening_balance::DOUBLE / nullif(sum(opening_balance) OVER (PARTITION BY from_bucket)::DOUBLE, 0) AS balance_share
FROM flows
