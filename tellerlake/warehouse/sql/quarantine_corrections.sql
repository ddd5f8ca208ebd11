WITH customers AS (
    SELECT 'customers' AS feed, customer_id AS record_key, row_id, ingestion_date
    FROM judged_customers
    WHERE is_valid_record
), branches AS (
    SELECT 'branches', branch_id AS record_key, row_id, ingestion_date
    FROM judged_branches
    WHERE is_valid_record
), accounts AS (
    SELECT 'accounts', account_id AS record_key, row_id, ingestion_date
    FROM judged_accounts
    WHERE is_valid_account_type AND is_valid_account_status AND is_valid_dates
        AND is_valid_status_date
        AND customer_id IN (SELECT record_key FROM customers)
        AND branch_id IN (SELECT record_key FROM branches)
        AND (account_id <> '' OR arrival = 1 AND is_valid_record)
), transactions AS (
    SELECT 'transactions', transaction_id, row_id, ingestion_date
    FROM judged_transactions
    WHERE is_valid_transaction_type AND is_valid_transaction_status AND is_valid_channel
        AND is_valid_amount AND is_valid_dates
        AND account_id IN (SELECT record_key FROM accounts)
), earliest AS (
    SELECT feed, record_key, first(row_id ORDER BY ingestion_date, row_id) AS recovered_row_id
    FROM (
        FROM customers UNION ALL FROM branches UNION ALL FROM accounts UNION ALL FROM transactions
    )
    GROUP BY ALL
)
SELECT feed, record_key, row_id AS rejected_row_id, recovered_row_id,
    quarantine_reason AS old_reason
FROM judged_records JOIN earliest USING (feed, record_key)
WHERE arrival = 1 AND is_valid_record IS NOT TRUE AND record_key <> ''
