SELECT branch_id, branch_name, city, state, region, branch_type, branch_status, opening_date
FROM silver_branches_stg
WHERE is_valid_record
