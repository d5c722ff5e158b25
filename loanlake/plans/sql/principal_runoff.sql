{layers}
, opened AS (
  SELECT out_prncp AS b, greatest(int_rate, 0) / 1200 AS r, term_months AS term,
    term_months - (date_part('year', DATE '2019-03-01') * 12 + 3 - date_part('year', issue_d_parsed) * 12 - date_part('month', issue_d_parsed)) AS open_months,
    int_rate IS NOT NULL AND term_months IS NOT NULL AND issue_d_parsed IS NOT NULL AS known
  FROM silver WHERE out_prncp > 0 AND delinquency_bucket <> 'charged_off'
),
terms AS (SELECT b, r, greatest(least(open_months, term), 1)::INTEGER AS n FROM opened WHERE known),
payments AS (
  SELECT b, r, n, unnest(range(1, n + 1)) AS k FROM terms
),
balances AS (
  SELECT k, r,
    CASE WHEN r > 0 THEN b * (pow(1 + r, n) - pow(1 + r, k - 1)) / (pow(1 + r, n) - 1) ELSE b * (n - k + 1) / n END AS before,
    CASE WHEN r > 0 THEN b * (pow(1 + r, n) - pow(1 + r, k)) / (pow(1 + r, n) - 1) ELSE b * (n - k) / n END AS after
  FROM payments
)
SELECT (DATE '2019-03-01' + to_months(k::INTEGER))::DATE AS due_month, count(*)::BIGINT AS loans, sum(before) AS opening_balance,
  sum(before - after) AS principal, sum(r * before) AS interest
FROM balances GROUP BY k
UNION ALL
SELECT NULL, count(*), sum(b), sum(b), NULL FROM opened WHERE NOT known HAVING count(*) > 0
