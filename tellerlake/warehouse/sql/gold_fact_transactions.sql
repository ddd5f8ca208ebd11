SELECT transaction_id, account_id, customer_id, branch_id,
    transaction_type, transaction_channel, transaction_status,
    merchant_name, merchant_category, reference_number, amount, t.currency,
    transaction_date, transaction_timestamp,
    year(transaction_date)::INT AS transaction_year,
    quarter(transaction_date)::INT AS transaction_quarter,
    month(transaction_date)::INT AS transaction_month,
    (dayofweek(transaction_date) + 1)::INT AS transaction_day_of_week,
    hour(transaction_timestamp)::INT AS transaction_hour,
    account_type,
    (transaction_status = 'Completed')::INT AS is_successful,
    (transaction_status = 'Failed')::INT AS is_failed,
    TIMESTAMPTZ '2025-01-01' AS fact_loaded_at
FROM silver_transactions AS t
LEFT JOIN silver_accounts USING (account_id)
