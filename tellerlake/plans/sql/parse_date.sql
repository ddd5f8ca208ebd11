SELECT row_id, transaction_date AS raw_value, as_date(transaction_date) AS transaction_date
FROM raw_transactions
