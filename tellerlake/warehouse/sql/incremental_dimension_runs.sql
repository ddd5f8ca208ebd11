WITH members AS (
    SELECT 'customers' AS feed, 'customer' AS dimension, row_id,
        NULL::DATE AS began, NULL::DATE AS ended, false AS ages
    FROM silver_customers_stg
    UNION ALL SELECT 'branches', 'branch', row_id, opening_date, NULL, true FROM silver_branches_stg
    UNION ALL
    SELECT 'accounts', 'account', row_id, opening_date, closing_date, account_status = 'Active'
    FROM silver_accounts_stg
)
SELECT dimension, record_key AS member_id,
    (if(ages, loaded_at::DATE, ended) - began)::INT AS age_days, loaded_at AS dim_updated_at
FROM members JOIN two_run_outcomes USING (feed, row_id)
WHERE verdict
