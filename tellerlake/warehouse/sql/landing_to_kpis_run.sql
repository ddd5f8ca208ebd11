-- Reads the landed files in place of the raw tables.
SELECT table_name, count(row_id) AS row_count, NULL::DOUBLE AS amount_total
FROM table_verdicts LEFT JOIN two_run_outcomes USING (feed, verdict)
GROUP BY table_name
UNION ALL SELECT 'bronze_customers', count(*), NULL FROM bronze_customers
UNION ALL SELECT 'bronze_branches', count(*), NULL FROM bronze_branches
UNION ALL SELECT 'bronze_accounts', count(*), NULL FROM bronze_accounts
UNION ALL SELECT 'bronze_transactions', count(*), NULL FROM bronze_transactions
UNION ALL SELECT 'silver_transactions', count(*), sum(amount) FROM two_run_fact
UNION ALL SELECT 'gold_fact_transactions', count(*), sum(amount) FROM two_run_fact
UNION ALL
SELECT 'kpi_total_transaction_value', 1, sum(amount) FROM two_run_fact WHERE is_successful = 1
UNION ALL SELECT 'kpi_total_transaction_count', 1, NULL
UNION ALL SELECT 'kpi_account_outflow_inflow', count(DISTINCT account_id), NULL FROM two_run_fact
UNION ALL
SELECT 'kpi_transaction_by_month', count(DISTINCT transaction_month), sum(amount) FROM two_run_fact
