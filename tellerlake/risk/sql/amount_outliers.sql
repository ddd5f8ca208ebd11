WITH amounts AS (
    SELECT *, row(account_id, transaction_type, currency) AS peers
    FROM completed_transactions
    WHERE isfinite(amount)
), medians AS (
    SELECT peers, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
        count(*) AS peer_count
    FROM amounts
    GROUP BY peers
)
SELECT transaction_id, account_id, transaction_type, currency, amount, median_amount, peer_count,
    amount / median_amount AS times_median
FROM amounts AS a JOIN medians AS m ON a.peers IS NOT DISTINCT FROM m.peers
WHERE peer_count >= 10 AND amount > 8 * median_amount
