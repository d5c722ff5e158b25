{layers}
, banded AS (
  SELECT grade, sub_grade,
         CASE WHEN isnan(fico_range_low) THEN fico_range_low ELSE floor(fico_range_low / 20) * 20 END AS fico_band,
         CASE WHEN isnan(dti) THEN dti ELSE floor(dti / 10) * 10 END AS dti_band,
         addr_state, CAST(loan_amnt AS DECIMAL(28,2)) AS amount,
         delinquency_bucket IN ('default', 'charged_off') AS bad
  FROM silver
),
agg AS (
  SELECT grade, sub_grade, fico_band, dti_band, addr_state,
         count(*) AS loans, sum(amount) AS volume, count(*) FILTER (WHERE bad) AS bad_loans,
         grouping(grade) AS gg, grouping(sub_grade) AS gs, grouping(fico_band) AS gf,
         grouping(dti_band) AS gd, grouping(addr_state) AS ga
  FROM banded
  GROUP BY GROUPING SETS ((grade), (grade, sub_grade), (fico_band), (dti_band), (addr_state), ())
)
SELECT CASE WHEN gg = 0 AND gs = 0 THEN 'grade_sub_grade'
            WHEN gg = 0 THEN 'grade'
            WHEN gf = 0 THEN 'fico_band'
            WHEN gd = 0 THEN 'dti_band'
            WHEN ga = 0 THEN 'state'
            ELSE 'total' END AS segment,
       grade, sub_grade, fico_band::DOUBLE AS fico_band, dti_band::DOUBLE AS dti_band, addr_state,
       loans::BIGINT AS loans, volume::DOUBLE AS volume, bad_loans::BIGINT AS bad_loans,
       bad_loans::DOUBLE / nullif(loans, 0) AS bad_rate
FROM agg
