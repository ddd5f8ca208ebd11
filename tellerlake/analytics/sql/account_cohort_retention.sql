WITH members AS (
    SELECT account_id, date_trunc('month', opening_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', opening_date)) AS cohort_size
    FROM gold_dim_account
    WHERE account_id IS NOT NULL
)
SELECT cohort_month,
    date_diff('month', cohort_month, transaction_date)::INT AS months_since_opening,
    cohort_size, count(DISTINCT account_id) AS active_accounts,
    count(DISTINCT account_id) / cohort_size AS retention
FROM members JOIN completed_transactions USING (account_id)
WHERE transaction_date >= cohort_month
GROUP BY cohort_month, months_since_opening, cohort_size
