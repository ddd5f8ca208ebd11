WITH RECURSIVE pairs AS (
    SELECT min(account_id) AS one, max(account_id) AS other
    FROM completed_transactions
    WHERE transaction_type = 'Transfer' AND reference_number <> ''
    GROUP BY reference_number
    HAVING count(DISTINCT account_id) = 2
), links AS (
    SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
), reached(account_id, hops, nearest_source_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id
    FROM gold_dim_account
    WHERE NOT is_active AND account_id IN (SELECT one FROM links)
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source_id)
    FROM reached JOIN links ON one = account_id
    WHERE other NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
