SELECT DISTINCT id, annual_inc_joint, dti_joint, verification_status_joint, sec_app_fico_range_low
FROM loan_extract
WHERE regexp_full_match(id, '[0-9]+') AND (annual_inc_joint IS NOT NULL OR dti_joint IS NOT NULL OR verification_status_joint IS NOT NULL OR sec_app_fico_range_low IS NOT NULL)
