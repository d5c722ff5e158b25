WITH e AS (SELECT DISTINCT id, loan_status AS from_status FROM loan_extract WHERE regexp_full_match(id, '[0-9]+')),
l AS (SELECT DISTINCT id, loan_status AS to_status FROM loan_delta WHERE regexp_full_match(id, '[0-9]+'))
SELECT from_status, to_status, count(*)::BIGINT AS ids
FROM e FULL OUTER JOIN l ON e.id = l.id
GROUP BY from_status, to_status
