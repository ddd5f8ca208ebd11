WITH payers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(transaction_date))::INT AS recency_days,
        count(*) AS frequency, sum(as_cents(amount)) AS monetary
    FROM completed_transactions
    WHERE transaction_type = 'Payment' AND amount < 1e15
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM payers
