WITH months AS (
    SELECT account_id, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM gold_dim_account
    WHERE account_id IS NOT NULL
), compared AS (
    SELECT account_id, month_start, signed_amount,
        date_diff('month', month_start, transaction_date) AS ahead
    FROM months LEFT JOIN postings USING (account_id)
)
SELECT account_id, month_start,
    sum(if(ahead < 0, signed_amount, 0)) AS opening_balance,
    sum(if(ahead = 0 AND signed_amount > 0, signed_amount, 0)) AS credits,
    sum(if(ahead = 0 AND signed_amount < 0, -signed_amount, 0)) AS debits,
    sum(if(ahead <= 0, signed_amount, 0)) AS closing_balance,
    count(*) FILTER (ahead = 0) AS posting_count
FROM compared
GROUP BY account_id, month_start
