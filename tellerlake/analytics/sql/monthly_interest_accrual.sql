WITH days AS (
    SELECT account_id, interest_rate, DATE '2024-01-01' + unnest(range(366))::INT AS day
    FROM gold_dim_account
    WHERE account_id IS NOT NULL AND isfinite(interest_rate) AND interest_rate > 0
), booked AS (
    SELECT account_id, transaction_date,
        sum(sum(signed_amount)) OVER (PARTITION BY account_id ORDER BY transaction_date) AS balance,
        sum(if(transaction_type = 'Interest Credit', signed_amount, 0)) AS interest
    FROM postings
    GROUP BY account_id, transaction_date
)
SELECT d.account_id, date_trunc('month', day)::DATE AS month_start,
    min(coalesce(balance, 0)) AS min_balance, avg(coalesce(balance, 0)) AS avg_daily_balance,
    sum(greatest(balance, 0)::DOUBLE * interest_rate / 36500) AS accrued_interest,
    sum(if(transaction_date = day, interest, 0)) AS credited_interest
FROM days AS d
ASOF LEFT JOIN booked AS b ON b.account_id = d.account_id AND day >= transaction_date
GROUP BY ALL
