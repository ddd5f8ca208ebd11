WITH former AS (
    SELECT customer_id, account_id
    FROM silver_accounts_stg SEMI JOIN silver_customers USING (customer_id)
    QUALIFY bool_and(coalesce(account_status = 'Closed' AND closing_date < '2024-01-01', false))
        OVER (PARTITION BY customer_id)
),
stored(table_name, customer_id, account_id, amount) AS (
    SELECT 'bronze_customers', customer_id, NULL, NULL::DOUBLE FROM raw_customers
    UNION ALL SELECT 'bronze_branches', NULL, NULL, NULL FROM raw_branches
    UNION ALL
    SELECT 'bronze_accounts', trimmed(customer_id), trimmed(account_id), NULL FROM raw_accounts
    UNION ALL SELECT 'bronze_transactions', NULL, trimmed(account_id), NULL FROM raw_transactions
    UNION ALL SELECT 'silver_customers', customer_id, NULL, NULL FROM silver_customers
    UNION ALL SELECT 'silver_branches', NULL, NULL, NULL FROM silver_branches
    UNION ALL SELECT 'silver_accounts', customer_id, account_id, NULL FROM silver_accounts
    UNION ALL SELECT 'silver_transactions', NULL, account_id, amount FROM silver_transactions
    UNION ALL
    SELECT 'silver_customers_quarantine', customer_id, NULL, NULL FROM silver_customers_quarantine
    UNION ALL SELECT 'silver_branches_quarantine', NULL, NULL, NULL FROM silver_branches_quarantine
    UNION ALL
    SELECT 'silver_accounts_quarantine', customer_id, account_id, NULL
    FROM silver_accounts_quarantine
    UNION ALL
    SELECT 'silver_transactions_quarantine', NULL, account_id, NULL
    FROM silver_transactions_quarantine
    UNION ALL SELECT 'gold_dim_customer', customer_id, NULL, NULL FROM gold_dim_customer
    UNION ALL SELECT 'gold_dim_branch', NULL, NULL, NULL FROM gold_dim_branch
    UNION ALL SELECT 'gold_dim_account', customer_id, account_id, NULL FROM gold_dim_account
    UNION ALL
    SELECT 'gold_fact_transactions', customer_id, account_id, amount FROM gold_fact_transactions
),
marked AS (
    SELECT *, NOT EXISTS (
        FROM former AS f WHERE f.customer_id = s.customer_id OR f.account_id = s.account_id
    ) AS kept
    FROM stored AS s
),
facts AS (
    SELECT *, NOT EXISTS (FROM former AS f WHERE f.account_id = s.account_id) AS kept
    FROM gold_fact_transactions AS s
),
names AS (
    SELECT unnest([table_name, 'bronze_' || feed]) AS table_name FROM table_verdicts
    UNION VALUES ('silver_transactions'), ('gold_fact_transactions')
)
SELECT table_name, count(kept) AS rows_before, count(*) FILTER (kept) AS rows_after,
    sum(amount) FILTER (kept) AS amount_total
FROM names LEFT JOIN marked USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'kpi_total_transaction_value', 1, 1, sum(amount) FROM facts WHERE kept AND is_successful = 1
UNION ALL SELECT 'kpi_total_transaction_count', 1, 1, NULL
UNION ALL
SELECT 'kpi_account_outflow_inflow', count(DISTINCT account_id),
    count(DISTINCT account_id) FILTER (kept), NULL
FROM facts
UNION ALL
SELECT 'kpi_transaction_by_month', count(DISTINCT transaction_month),
    count(DISTINCT transaction_month) FILTER (kept), sum(amount) FILTER (kept)
FROM facts
