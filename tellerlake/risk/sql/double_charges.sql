SELECT transaction_id, lag(transaction_id) OVER charges AS previous_transaction_id,
    account_id, merchant_name, amount,
    (epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER charges)) / 1e6
        AS gap_seconds
FROM merchant_payments
WINDOW charges AS (
    PARTITION BY account_id, merchant_name, amount, currency
    ORDER BY transaction_timestamp, transaction_id NULLS FIRST
)
QUALIFY gap_seconds <= 120
