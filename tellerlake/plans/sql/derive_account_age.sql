SELECT row_id, account_status, opening_date, closing_date,
    (if(account_status = 'Active', DATE '2025-01-01', closing_date) - opening_date)::INT
        AS account_age_days,
    (account_status = 'Active') IS TRUE AS is_active
FROM judged_accounts
