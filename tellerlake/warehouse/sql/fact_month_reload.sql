SELECT transaction_date, fact_loaded_at, count(*) AS row_count, sum(amount) AS total_amount
FROM (
    SELECT * FROM two_run_fact WHERE transaction_date NOT BETWEEN '2024-03-01' AND '2024-03-31'
    UNION ALL
    SELECT * REPLACE (TIMESTAMPTZ '2025-01-02' AS fact_loaded_at)
    FROM gold_fact_transactions
    WHERE transaction_date BETWEEN '2024-03-01' AND '2024-03-31'
)
GROUP BY ALL
