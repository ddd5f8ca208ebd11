SELECT account_id, customer_id, branch_id, account_type, account_status,
    opening_date, closing_date, currency, account_tier, interest_rate
FROM silver_accounts_stg
WHERE is_valid_record
