{layers}
SELECT issue_year, count(*)::BIGINT AS row_count, count(DISTINCT id)::BIGINT AS distinct_ids
FROM bronze GROUP BY issue_year
