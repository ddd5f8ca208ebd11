WITH used AS (
    SELECT account_id, max(transaction_date) AS last_activity_date
    FROM completed_transactions
    WHERE transaction_channel <> 'System'
    GROUP BY account_id
)
SELECT account_id, customer_id, branch_id, last_activity_date,
    (DATE '2025-01-01' - greatest(last_activity_date, opening_date))::INT AS idle_days
FROM gold_dim_account LEFT JOIN used USING (account_id)
WHERE is_active AND account_id IS NOT NULL AND idle_days >= 180
