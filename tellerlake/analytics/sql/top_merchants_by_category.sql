WITH merchants AS (
    SELECT merchant_category, currency, merchant_name, sum(as_cents(amount)) AS total_spend,
        count(*) AS payment_count, count(DISTINCT customer_id) AS customer_count
    FROM merchant_payments
    WHERE amount < 1e15
    GROUP BY ALL
)
SELECT merchant_category, currency,
    (row_number() OVER (market ORDER BY total_spend DESC, merchant_name))::INT AS spend_rank,
    merchant_name, total_spend, payment_count, customer_count,
    total_spend::DOUBLE / nullif(sum(total_spend) OVER market, 0)::DOUBLE AS spend_share
FROM merchants
WINDOW market AS (PARTITION BY merchant_category, currency)
QUALIFY spend_rank <= 10
