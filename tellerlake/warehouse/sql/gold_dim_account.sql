SELECT *,
    (if(account_status = 'Active', DATE '2025-01-01', closing_date) - opening_date)::INT
        AS account_age_days,
    account_status = 'Active' AS is_active, TIMESTAMPTZ '2025-01-01' AS dim_updated_at
FROM silver_accounts
