WITH cells AS (
  SELECT column_name, v
  FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_extract)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT column_name, (count(*) - count(v))::BIGINT AS null_count FROM cells GROUP BY column_name),
total AS (SELECT count(*) AS n FROM loan_extract),
positions AS (
  SELECT column_name, ordinal_position::INTEGER AS col_position
  FROM information_schema.columns WHERE table_name = 'loan_extract'
),
profile AS (
  SELECT p.column_name, p.col_position, coalesce(c.null_count, 0)::BIGINT AS null_count,
         CASE WHEN t.n > 0 THEN CAST((20000 * coalesce(c.null_count, 0) + t.n) // (2 * t.n) AS DOUBLE) / 100 END AS null_pct,
         CASE WHEN t.n > 0 THEN coalesce(c.null_count, 0)::DOUBLE / t.n END AS null_fraction
  FROM positions p CROSS JOIN total t LEFT JOIN counts c ON c.column_name = p.column_name
)
SELECT column_name, col_position, null_count, null_pct FROM profile
