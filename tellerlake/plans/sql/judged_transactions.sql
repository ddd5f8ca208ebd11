-- Every transaction record, cleaned and judged, with its place among the records of its id.
WITH cleaned AS (
    SELECT row_id, trimmed(transaction_id) AS transaction_id, trimmed(account_id) AS account_id,
        title_case(transaction_type) AS transaction_type,
        trimmed(transaction_channel) AS transaction_channel,
        title_case(transaction_status) AS transaction_status,
        as_number(amount) AS amount, upper(trimmed(currency)) AS currency,
        as_date(transaction_date) AS transaction_date,
        as_timestamp(transaction_timestamp) AS transaction_timestamp,
        trimmed(merchant_name) AS merchant_name, title_case(merchant_category) AS merchant_category,
        trimmed(reference_number) AS reference_number, as_timestamp(created_at) AS created_at,
        file_name, file_path, ingestion_date, update_date
    FROM raw_transactions
), flagged AS (
    SELECT *,
        (account_id IN (SELECT account_id FROM silver_accounts)) IS TRUE AS is_valid_account,
        transaction_type
            IN ('Payment', 'Deposit', 'Transfer', 'Withdrawal', 'Fee', 'Interest Credit')
            AS is_valid_transaction_type,
        transaction_status IN ('Completed', 'Failed', 'Reversed') AS is_valid_transaction_status,
        transaction_channel IN ('Mobile', 'Internet Banking', 'Branch', 'ATM', 'System')
            AS is_valid_channel,
        (amount > 0) IS TRUE AS is_valid_amount,
        (transaction_date <= '2025-01-01') IS TRUE AND transaction_timestamp IS NOT NULL
            AS is_valid_dates
    FROM cleaned
)
SELECT *,
    is_valid_account AND is_valid_transaction_type AND is_valid_transaction_status
        AND is_valid_channel AND is_valid_amount AND is_valid_dates AS is_valid_record,
    CASE false
        WHEN is_valid_account THEN 'Account ID not found in accounts table'
        WHEN is_valid_transaction_type THEN 'Invalid transaction type'
        WHEN is_valid_transaction_status THEN 'Invalid transaction status'
        WHEN is_valid_channel THEN 'Invalid transaction channel'
        WHEN is_valid_amount THEN 'Invalid or missing amount'
        WHEN is_valid_dates THEN 'Invalid transaction dates'
    END AS quarantine_reason,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_date, row_id) AS arrival
FROM flagged
