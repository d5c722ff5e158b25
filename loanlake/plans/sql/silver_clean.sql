{layers}
SELECT * FROM silver
