SELECT transaction_id, account_id, transaction_type, transaction_status, amount, transaction_date,
    fact_loaded_at, received_after
FROM (
    SELECT *, if(fact_loaded_at = '2024-07-01', 1, 2) AS received_after FROM two_run_fact
    UNION ALL
    SELECT * REPLACE (TIMESTAMPTZ '2025-01-02' AS fact_loaded_at), 3
    FROM gold_fact_transactions
    WHERE transaction_date BETWEEN '2024-03-01' AND '2024-03-31'
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_after) = 1
