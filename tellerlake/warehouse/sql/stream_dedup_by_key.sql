SELECT transaction_id, row_id, ingestion_date FROM silver_transactions_stg
