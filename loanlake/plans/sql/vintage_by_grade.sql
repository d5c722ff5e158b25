{layers}
, as_of AS (SELECT max(last_pymnt_d_parsed) AS d FROM silver),
base AS (
  SELECT issue_d_parsed AS cohort, grade,
         CASE WHEN delinquency_bucket IN ('default', 'charged_off')
              THEN datediff('month', issue_d_parsed, greatest(coalesce(last_pymnt_d_parsed, issue_d_parsed), issue_d_parsed)) END AS bad_offset
  FROM silver
  WHERE issue_d_parsed IS NOT NULL AND issue_d_parsed <= (SELECT d FROM as_of)
),
sizes AS (SELECT cohort, grade, count(*) AS cohort_loans FROM base GROUP BY ALL),
grid AS (
  SELECT s.cohort, s.grade, s.cohort_loans,
         unnest(generate_series(0, datediff('month', s.cohort, (SELECT d FROM as_of)))) AS months_on_book
  FROM sizes s
)
SELECT s.cohort, s.grade, s.months_on_book::INTEGER AS months_on_book, s.cohort_loans::BIGINT AS cohort_loans,
       (SELECT count(*) FROM base b WHERE b.cohort = s.cohort AND b.grade IS NOT DISTINCT FROM s.grade AND b.bad_offset <= s.months_on_book)::BIGINT AS cumulative_bad,
       (SELECT count(*) FROM base b WHERE b.cohort = s.cohort AND b.grade IS NOT DISTINCT FROM s.grade AND b.bad_offset <= s.months_on_book)::DOUBLE / s.cohort_loans AS cumulative_bad_rate
FROM grid s
