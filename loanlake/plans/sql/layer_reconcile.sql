{layers}
, b AS (SELECT issue_year, count(*) AS n, count(DISTINCT id) AS ids FROM bronze GROUP BY issue_year),
s AS (SELECT issue_year, count(*) AS n, count(DISTINCT id) AS ids FROM silver GROUP BY issue_year)
SELECT coalesce(b.issue_year, s.issue_year) AS issue_year,
       coalesce(b.n, 0)::BIGINT AS bronze_rows,
       coalesce(s.n, 0)::BIGINT AS silver_rows,
       coalesce(b.ids, 0)::BIGINT AS bronze_ids,
       coalesce(s.ids, 0)::BIGINT AS silver_ids,
       coalesce(b.n, 0) = coalesce(s.n, 0) AND coalesce(b.ids, 0) = coalesce(s.ids, 0) AS matched
FROM b FULL OUTER JOIN s ON b.issue_year = s.issue_year
