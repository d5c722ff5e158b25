{layers}
SELECT id, term, term_months FROM silver
