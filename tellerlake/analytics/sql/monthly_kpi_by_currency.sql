WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency,
        count(*) AS transaction_count, sum(amount) AS total_value, avg(amount) AS avg_value
    FROM completed_transactions
    GROUP BY ALL
)
SELECT m.*, p.total_value AS previous_month_value, m.total_value / p.total_value AS growth_factor,
    sum(m.total_value) OVER (PARTITION BY m.currency, year(m.month_start) ORDER BY m.month_start)
        AS year_to_date_value
FROM months AS m
LEFT JOIN months AS p
    ON p.currency IS NOT DISTINCT FROM m.currency
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
