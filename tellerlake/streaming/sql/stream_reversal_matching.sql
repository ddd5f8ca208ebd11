SELECT r.transaction_id AS reversal_id, o.transaction_id AS original_id,
    r.account_id, r.reference_number, r.amount, o.account_id IS NOT NULL AS is_matched,
    (epoch_us(r.transaction_timestamp) - epoch_us(o.transaction_timestamp)) / 1e6
        AS seconds_to_reversal
FROM gold_fact_transactions AS r
LEFT JOIN (FROM completed_transactions WHERE reference_number <> '') AS o
    ON o.account_id = r.account_id AND o.reference_number = r.reference_number
    AND o.transaction_timestamp
        BETWEEN r.transaction_timestamp - INTERVAL 168 HOUR AND r.transaction_timestamp
WHERE r.transaction_status = 'Reversed'
