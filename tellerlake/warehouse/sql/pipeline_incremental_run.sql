-- Reads the landed files in place of the raw tables.
SELECT transaction_month, count(transaction_id) AS total_transaction,
    sum(amount) AS total_transaction_value, avg(amount) AS avg_transaction_value,
    max(amount) AS max_transaction_value, min(amount) AS min_transaction_value
FROM two_run_fact
GROUP BY transaction_month
