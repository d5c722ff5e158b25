{layers}
, incoming AS (SELECT DISTINCT * FROM silver_delta)
SELECT * FROM silver WHERE id NOT IN (SELECT id FROM incoming)
UNION ALL
SELECT * FROM incoming
