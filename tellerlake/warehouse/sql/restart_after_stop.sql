SELECT row_id, transaction_id, if(is_valid_record, 'clean', 'quarantine') AS destination,
    quarantine_reason
FROM silver_transactions_stg
WHERE is_valid_record IS NOT NULL
