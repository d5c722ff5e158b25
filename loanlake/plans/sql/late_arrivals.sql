WITH known AS (SELECT DISTINCT id FROM loan_extract WHERE regexp_full_match(id, '[0-9]+')),
fresh AS (
  SELECT DISTINCT id, issue_d FROM loan_delta
  WHERE regexp_full_match(id, '[0-9]+') AND id NOT IN (SELECT id FROM known)
),
parsed AS (
  SELECT id, issue_d,
    CASE WHEN regexp_full_match(issue_d, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}')
         THEN make_date(CAST(right(issue_d, 4) AS INTEGER),
                        (strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(issue_d, 3))) + 2) // 3, 1) END AS issue_d_parsed
  FROM fresh
)
SELECT id, issue_d, issue_d_parsed, datediff('month', issue_d_parsed, DATE '2019-04-01')::INTEGER AS months_late
FROM parsed WHERE issue_d_parsed < DATE '2019-03-01'
