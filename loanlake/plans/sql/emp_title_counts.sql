WITH t AS (
  SELECT emp_title,
         nullif(lower(regexp_replace(regexp_replace(emp_title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS title_norm
  FROM loan_extract WHERE regexp_full_match(id, '[0-9]+')
)
SELECT title_norm, count(*)::BIGINT AS loans, count(DISTINCT emp_title)::BIGINT AS raw_variants
FROM t GROUP BY title_norm
