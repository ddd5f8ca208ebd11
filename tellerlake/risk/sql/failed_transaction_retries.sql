SELECT f.transaction_id, f.account_id, f.transaction_channel, f.amount,
    r.account_id IS NOT NULL AS is_recovered, r.transaction_id AS retry_transaction_id,
    (epoch_us(r.transaction_timestamp) - epoch_us(f.transaction_timestamp)) / 1e6
        AS seconds_to_retry
FROM gold_fact_transactions AS f
LEFT JOIN completed_transactions AS r
    ON r.account_id = f.account_id AND r.transaction_type = f.transaction_type
    AND r.amount = f.amount
    AND r.transaction_timestamp > f.transaction_timestamp
    AND r.transaction_timestamp <= f.transaction_timestamp + INTERVAL 600 SECOND
WHERE f.is_failed = 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY f.transaction_id ORDER BY r.transaction_timestamp, r.transaction_id NULLS FIRST
)
