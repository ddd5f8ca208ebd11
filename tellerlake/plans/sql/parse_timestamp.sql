SELECT row_id, transaction_timestamp AS raw_value,
    as_timestamp(transaction_timestamp) AS transaction_timestamp
FROM raw_transactions
