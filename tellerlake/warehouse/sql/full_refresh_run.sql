SELECT table_name, count(row_id) AS row_count, NULL::DOUBLE AS amount_total
FROM table_verdicts AS t
LEFT JOIN judged_records AS r ON r.feed = t.feed AND is_valid_record = verdict AND arrival = 1
GROUP BY table_name
UNION ALL SELECT 'silver_transactions', count(*), sum(amount) FROM silver_transactions
UNION ALL SELECT 'gold_fact_transactions', count(*), sum(amount) FROM gold_fact_transactions
UNION ALL SELECT 'kpi_total_transaction_value', 1, sum(amount) FROM completed_transactions
UNION ALL SELECT 'kpi_total_transaction_count', 1, NULL
UNION ALL SELECT 'kpi_account_outflow_inflow', count(*), NULL FROM kpi_account_outflow_inflow
UNION ALL
SELECT 'kpi_transaction_by_month', count(*), sum(total_transaction_value)
FROM kpi_transaction_by_month
