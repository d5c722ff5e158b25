{layers}
, p AS (SELECT DISTINCT * FROM silver),
opened AS (SELECT * FROM p WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off'),
landed AS (
  SELECT id, bool_or(delinquency_bucket = 'current' AND out_prncp = 0) AS paid_off
  FROM silver_delta GROUP BY id
),
flagged AS (
  SELECT year(o.issue_d_parsed) AS issue_year, o.term_months,
         CAST(o.out_prncp AS DECIMAL(28,2)) AS balance,
         coalesce(l.paid_off, false)
           AND datediff('month', o.issue_d_parsed, DATE '2019-04-01') < o.term_months AS early
  FROM opened o LEFT JOIN landed l ON l.id = o.id
)
SELECT issue_year::INTEGER AS issue_year, term_months::INTEGER AS term_months,
       count(*)::BIGINT AS open_loans, sum(balance)::DOUBLE AS open_balance,
       (count(*) FILTER (WHERE early))::BIGINT AS prepaid_loans,
       coalesce(sum(balance) FILTER (WHERE early), 0)::DOUBLE AS prepaid_balance,
       coalesce(sum(balance) FILTER (WHERE early), 0)::DOUBLE / nullif(sum(balance)::DOUBLE, 0) AS prepayment_rate
FROM flagged GROUP BY ALL
