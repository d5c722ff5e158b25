WITH typed AS (
  SELECT settlement_status, grade, loan_status, lower(issue_d) AS issue_d,
    CASE WHEN regexp_full_match(trim(funded_amnt), '[+-]?[0-9]+([.][0-9]*)?') THEN CAST(trim(funded_amnt) AS DECIMAL(28,2)) END AS funded,
    CASE WHEN regexp_full_match(trim(total_rec_prncp), '[+-]?[0-9]+([.][0-9]*)?') THEN CAST(trim(total_rec_prncp) AS DECIMAL(28,2)) END AS repaid,
    CASE WHEN regexp_full_match(trim(recoveries), '[+-]?[0-9]+([.][0-9]*)?') THEN CAST(trim(recoveries) AS DECIMAL(28,2)) END AS recoveries
  FROM loan_extract WHERE regexp_full_match(id, '[0-9]+')
),
lost AS (
  SELECT settlement_status, grade, recoveries, funded - repaid AS exposure,
    CASE WHEN regexp_full_match(issue_d, '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}') THEN right(issue_d, 4)::INTEGER END AS y
  FROM typed
  WHERE loan_status IN ('Charged Off', 'Does not meet the credit policy. Status:Charged Off')
    AND funded IS NOT NULL AND repaid IS NOT NULL AND recoveries IS NOT NULL
),
peers AS (SELECT grade, y, sum(exposure) AS e, sum(recoveries) AS r FROM lost WHERE settlement_status IS NULL GROUP BY ALL),
settled AS (
  SELECT l.*, coalesce(p.e > 0, FALSE) AS matched, p.r::DOUBLE / nullif(p.e::DOUBLE, 0) AS rate
  FROM lost l LEFT JOIN peers p ON p.grade IS NOT DISTINCT FROM l.grade AND p.y IS NOT DISTINCT FROM l.y
  WHERE l.settlement_status IS NOT NULL
),
sums AS (
  SELECT settlement_status, count(*) AS settled_loans, count(*) FILTER (WHERE matched) AS matched_loans,
    coalesce(sum(exposure) FILTER (WHERE matched), 0)::DOUBLE AS exposure, coalesce(sum(recoveries) FILTER (WHERE matched), 0)::DOUBLE AS recoveries,
    coalesce(sum(exposure::DOUBLE * rate) FILTER (WHERE matched), 0) AS peer_recoveries
  FROM settled GROUP BY settlement_status
)
SELECT *, (recoveries - peer_recoveries) / nullif(exposure, 0) AS uplift FROM sums
