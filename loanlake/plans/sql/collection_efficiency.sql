{layers}
, earlier AS (
  SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_pymnt_d_parsed DESC NULLS LAST, total_pymnt DESC NULLS LAST,
    out_prncp DESC NULLS LAST, installment DESC NULLS LAST, delinquency_bucket ASC NULLS LAST) = 1
), later AS (
  SELECT * FROM silver_delta QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_pymnt_d_parsed DESC NULLS LAST, total_pymnt DESC NULLS LAST,
    out_prncp DESC NULLS LAST, installment DESC NULLS LAST, delinquency_bucket ASC NULLS LAST) = 1
), pairs AS (
  SELECT e.delinquency_bucket AS from_bucket, CAST(e.installment AS DECIMAL(28,2)) AS due,
         CAST(l.total_pymnt AS DECIMAL(28,2)) - CAST(e.total_pymnt AS DECIMAL(28,2)) AS paid
  FROM earlier e JOIN later l USING (id)
  WHERE e.out_prncp > 0 AND e.delinquency_bucket <> 'charged_off'
), agg AS (
  SELECT from_bucket, count(*) AS loans, count(due + paid) AS measured,
         coalesce(sum(due) FILTER (WHERE paid IS NOT NULL), 0)::DOUBLE AS amount_due,
         coalesce(sum(paid) FILTER (WHERE due IS NOT NULL), 0)::DOUBLE AS amount_paid,
         coalesce(sum(CASE WHEN paid < 0 THEN least(0, due) WHEN paid < due THEN paid ELSE due END)
                  FILTER (WHERE due IS NOT NULL AND paid IS NOT NULL), 0)::DOUBLE AS paid_on_due
  FROM pairs GROUP BY 1
)
SELECT from_bucket, loans::BIGINT AS loans, measured::BIGINT AS measured_loans, amount_due, amount_paid, paid_on_due,
       paid_on_due / nullif(amount_due, 0) AS collection_rate
FROM agg
