WITH placed AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start,
        dense_rank() OVER (
            PARTITION BY account_id, merchant_name, amount
            ORDER BY date_trunc('month', transaction_date)
        ) AS place
    FROM merchant_payments
    WHERE isfinite(amount)
)
SELECT account_id, merchant_name, amount,
    min(month_start) AS first_month, max(month_start) AS last_month,
    count(DISTINCT month_start)::INT AS month_count, count(*) AS payment_count
FROM placed
GROUP BY account_id, merchant_name, amount, month_start - to_months(place::INT)
HAVING month_count >= 3
