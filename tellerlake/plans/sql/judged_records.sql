-- The outcome of every record of all four feeds.
SELECT feed, record_key, row_id, file_name, ingestion_date,
    is_valid_record, quarantine_reason, arrival
FROM (
    SELECT 'customers' AS feed, customer_id AS record_key, * FROM judged_customers
    UNION ALL BY NAME SELECT 'branches' AS feed, branch_id AS record_key, * FROM judged_branches
    UNION ALL BY NAME SELECT 'accounts' AS feed, account_id AS record_key, * FROM judged_accounts
    UNION ALL BY NAME
    SELECT 'transactions' AS feed, transaction_id AS record_key, * FROM judged_transactions
)
