SELECT *, TIMESTAMPTZ '2025-01-01' AS quarantine_timestamp
FROM silver_branches_stg
WHERE NOT is_valid_record
