{layers}
, p AS (SELECT DISTINCT * FROM silver),
q AS (SELECT DISTINCT * FROM silver_delta),
opened AS (SELECT * FROM p WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off'),
pairs AS (
  SELECT o.grade, o.delinquency_bucket AS from_bucket,
         CASE WHEN q.id IS NULL THEN 'exited'
              WHEN q.delinquency_bucket = 'current' AND q.out_prncp = 0 THEN 'paid_off'
              ELSE q.delinquency_bucket END AS to_bucket,
         CAST(o.out_prncp AS DECIMAL(28,2)) AS balance
  FROM opened o LEFT JOIN q ON q.id = o.id
),
flows AS (SELECT grade, from_bucket, to_bucket, count(*) AS loans, sum(balance) AS opening_balance FROM pairs GROUP BY ALL)
SELECT grade, from_bucket,
       sum(loans)::BIGINT AS loans,
       coalesce(sum(loans) FILTER (WHERE to_bucket IN ('current', 'paid_off')), 0)::BIGINT AS cured_loans,
       coalesce(sum(loans) FILTER (WHERE to_bucket IN ('current', 'paid_off')), 0)::DOUBLE
         / nullif(sum(loans)::DOUBLE, 0) AS cure_rate,
       coalesce(sum(opening_balance) FILTER (WHERE to_bucket IN ('current', 'paid_off')), 0)::DOUBLE
         / nullif(sum(opening_balance)::DOUBLE, 0) AS balance_cure_rate
FROM flows
WHERE from_bucket IN ('late_early', 'late_late', 'default')
GROUP BY grade, from_bucket
