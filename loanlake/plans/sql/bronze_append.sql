{layers}
SELECT * FROM bronze
UNION ALL
SELECT * FROM bronze_delta
