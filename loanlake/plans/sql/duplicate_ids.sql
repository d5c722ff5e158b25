WITH versions AS (
  SELECT *, count(*) AS copies FROM loan_extract WHERE regexp_full_match(id, '[0-9]+') GROUP BY ALL
)
SELECT id, sum(copies)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM versions GROUP BY id HAVING sum(copies) >= 2
