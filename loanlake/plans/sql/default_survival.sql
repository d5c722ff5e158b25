{layers}
, seen AS (
  SELECT grade, delinquency_bucket IN ('default', 'charged_off') AS bad,
    greatest(coalesce(date_diff('month', issue_d_parsed, last_pymnt_d_parsed), 0), 0)::INTEGER AS t
  FROM silver WHERE issue_d_parsed IS NOT NULL
),
months AS (SELECT grade, unnest(range(0, max(t) + 1))::INTEGER AS m FROM seen GROUP BY grade),
counted AS (
  SELECT m.grade, m.m, count(*) FILTER (WHERE s.t >= m.m) AS at_risk,
    count(*) FILTER (WHERE s.t = m.m AND bad) AS defaults, count(*) FILTER (WHERE s.t = m.m AND NOT bad) AS exits
  FROM months m JOIN seen s ON s.grade IS NOT DISTINCT FROM m.grade GROUP BY m.grade, m.m
)
SELECT grade, m AS months_on_book, at_risk, defaults, exits,
  product(1 - defaults / at_risk) OVER (PARTITION BY grade ORDER BY m) AS survival
FROM counted
