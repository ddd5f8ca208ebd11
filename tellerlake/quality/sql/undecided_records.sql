SELECT 'accounts' AS feed, row_id, account_id AS record_key, file_name,
    concat_ws(',',
        if(account_status IS NULL, 'account_status', NULL),
        if(account_type IS NULL, 'account_type', NULL)) AS missing_columns
FROM silver_accounts_stg
WHERE is_valid_record IS NULL
UNION ALL
SELECT 'transactions', row_id, transaction_id, file_name,
    concat_ws(',',
        if(transaction_channel IS NULL, 'transaction_channel', NULL),
        if(transaction_status IS NULL, 'transaction_status', NULL),
        if(transaction_type IS NULL, 'transaction_type', NULL))
FROM silver_transactions_stg
WHERE is_valid_record IS NULL
