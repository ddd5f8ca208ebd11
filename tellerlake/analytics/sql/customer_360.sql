WITH holdings AS (
    SELECT customer_id, count(*) AS accounts, count(*) FILTER (is_active) AS active,
        min(opening_date) AS first_opening_date
    FROM gold_dim_account
    GROUP BY customer_id
), attempts AS (
    SELECT customer_id, count(*) AS made, sum(is_failed)::BIGINT AS failed
    FROM gold_fact_transactions
    GROUP BY customer_id
), completions AS (
    SELECT customer_id,
        sum(amount) FILTER (transaction_type IN ('Deposit', 'Interest Credit')) AS inflow,
        sum(amount) FILTER (transaction_type IN ('Withdrawal', 'Payment', 'Fee')) AS outflow,
        max(transaction_date) AS last_transaction_date,
        first(transaction_channel ORDER BY uses DESC, transaction_channel) AS main_channel
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id, transaction_channel) AS uses
        FROM completed_transactions
    )
    GROUP BY customer_id
)
SELECT customer_id, full_name, email,
    coalesce(accounts, 0) AS account_count, coalesce(active, 0) AS active_account_count,
    first_opening_date, coalesce(made, 0) AS transaction_count, coalesce(failed, 0) AS failed_count,
    coalesce(inflow, 0) AS total_inflow, coalesce(outflow, 0) AS total_outflow,
    last_transaction_date, main_channel
FROM gold_dim_customer
LEFT JOIN holdings USING (customer_id)
LEFT JOIN attempts USING (customer_id)
LEFT JOIN completions USING (customer_id)
