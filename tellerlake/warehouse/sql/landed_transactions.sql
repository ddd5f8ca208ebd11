SELECT row_id,
    record['transaction_id'] AS transaction_id, record['account_id'] AS account_id,
    record['transaction_type'] AS transaction_type,
    record['transaction_channel'] AS transaction_channel,
    record['transaction_status'] AS transaction_status, record['amount'] AS amount,
    record['currency'] AS currency, record['transaction_date'] AS transaction_date,
    record['transaction_timestamp'] AS transaction_timestamp,
    record['merchant_name'] AS merchant_name, record['merchant_category'] AS merchant_category,
    record['reference_number'] AS reference_number, record['created_at'] AS created_at,
    file_name, file_path, ingestion_date, update_date
FROM landed_records
WHERE feed = 'transactions'
