{layers}
SELECT sub_grade, year(issue_d_parsed)::INTEGER AS issue_year, count(*)::BIGINT AS loans,
       avg(int_rate) AS avg_int_rate, min(int_rate) AS min_int_rate, max(int_rate) AS max_int_rate,
       sum(int_rate * loan_amnt) FILTER (WHERE int_rate IS NOT NULL AND loan_amnt IS NOT NULL)
         / nullif(sum(loan_amnt) FILTER (WHERE int_rate IS NOT NULL AND loan_amnt IS NOT NULL), 0) AS weighted_int_rate
FROM silver GROUP BY ALL
