-- Each key's first record as judged by the run that loaded it: against that run's clock, and
-- against the parents that were clean by then. A record that is invalid at year end always was.
WITH runs AS (
    SELECT feed, row_id,
        if(ingestion_date <= '2024-07-01', '2024-07-01', '2025-01-01')::TIMESTAMPTZ AS loaded_at
    FROM judged_records
), customers AS (
    SELECT feed, row_id, customer_id AS record_key, loaded_at, is_valid_record,
        if(date_of_birth > loaded_at, 'Invalid date of birth', NULL) AS held_for
    FROM silver_customers_stg JOIN runs USING (row_id)
    WHERE feed = 'customers'
), branches AS (
    SELECT feed, row_id, branch_id AS record_key, loaded_at, is_valid_record,
        if(opening_date > loaded_at, 'Invalid date of birth', NULL) AS held_for
    FROM silver_branches_stg JOIN runs USING (row_id)
    WHERE feed = 'branches'
), accounts AS (
    SELECT r.feed, a.row_id, account_id AS record_key, r.loaded_at, a.is_valid_record,
        CASE
            WHEN c.loaded_at > r.loaded_at OR c.held_for IS NOT NULL
                THEN 'Customer ID not found in customers table'
            WHEN b.loaded_at > r.loaded_at OR b.held_for IS NOT NULL
                THEN 'Branch ID not found in branches table'
            WHEN opening_date > r.loaded_at THEN 'Invalid account dates (opening/closing date)'
        END AS held_for
    FROM silver_accounts_stg AS a
    JOIN runs AS r ON r.feed = 'accounts' AND r.row_id = a.row_id
    LEFT JOIN customers AS c ON c.record_key = customer_id
    LEFT JOIN branches AS b ON b.record_key = branch_id
), transactions AS (
    SELECT r.feed, t.row_id, transaction_id AS record_key, r.loaded_at, t.is_valid_record,
        CASE
            WHEN a.loaded_at > r.loaded_at OR a.held_for IS NOT NULL
                THEN 'Account ID not found in accounts table'
            WHEN transaction_date > r.loaded_at THEN 'Invalid transaction dates'
        END AS held_for
    FROM silver_transactions_stg AS t
    JOIN runs AS r ON r.feed = 'transactions' AND r.row_id = t.row_id
    LEFT JOIN accounts AS a ON a.record_key = account_id
)
SELECT *, is_valid_record AND held_for IS NULL AS verdict
FROM (FROM customers UNION ALL FROM branches UNION ALL FROM accounts UNION ALL FROM transactions)
