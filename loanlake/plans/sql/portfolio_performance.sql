{layers}
SELECT delinquency_bucket,
       count(*)::BIGINT AS loans,
       sum(CAST(funded_amnt AS DECIMAL(28,2)))::DOUBLE AS funded_amount,
       sum(CAST(out_prncp AS DECIMAL(28,2)))::DOUBLE AS outstanding_principal,
       sum(CAST(total_rec_prncp AS DECIMAL(28,2)))::DOUBLE AS principal_received,
       sum(CAST(total_rec_int AS DECIMAL(28,2)))::DOUBLE AS interest_received,
       sum(CAST(total_rec_late_fee AS DECIMAL(28,2)))::DOUBLE AS fees_received
FROM silver GROUP BY delinquency_bucket
