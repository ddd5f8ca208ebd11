WITH traced AS (
    SELECT t.account_id, t.amount,
        CASE false WHEN is_valid_customer THEN 'customers' WHEN is_valid_branch THEN 'branches'
            ELSE 'accounts' END AS root_feed,
        CASE false WHEN is_valid_customer THEN customer_id WHEN is_valid_branch THEN branch_id
            ELSE t.account_id END AS root_key
    FROM silver_transactions_quarantine AS t
    LEFT JOIN silver_accounts_stg AS a ON a.account_id = t.account_id
    WHERE NOT is_valid_account
)
SELECT root_feed, root_key,
    if(row_id IS NULL, 'missing', coalesce(quarantine_reason, 'undecided')) AS root_reason,
    count(*) AS transaction_count, count(DISTINCT account_id) AS account_count,
    sum(if(isfinite(amount) AND amount > 0, amount, 0)) AS blocked_amount
FROM traced
LEFT JOIN (FROM judged_records WHERE arrival = 1) ON feed = root_feed AND record_key = root_key
GROUP BY ALL
