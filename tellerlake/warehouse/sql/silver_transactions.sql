SELECT transaction_id, account_id, transaction_type, transaction_channel, transaction_status,
    amount, currency, transaction_date, transaction_timestamp,
    merchant_name, merchant_category, reference_number, created_at
FROM silver_transactions_stg
WHERE is_valid_record
