SELECT row_id,
    record['account_id'] AS account_id, record['customer_id'] AS customer_id,
    record['branch_id'] AS branch_id, record['account_type'] AS account_type,
    record['account_status'] AS account_status, record['opening_date'] AS opening_date,
    record['closing_date'] AS closing_date, record['currency'] AS currency,
    record['account_tier'] AS account_tier, record['interest_rate'] AS interest_rate,
    file_name, file_path, ingestion_date, update_date
FROM landed_records
WHERE feed = 'accounts'
