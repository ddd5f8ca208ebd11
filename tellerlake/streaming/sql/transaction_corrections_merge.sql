SELECT transaction_id, row_id, account_id, transaction_type, transaction_status,
    amount, currency, transaction_date
FROM judged_transactions
WHERE is_valid_record AND transaction_id <> ''
QUALIFY arrival = max(arrival) OVER (PARTITION BY transaction_id)
