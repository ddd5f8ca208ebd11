WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS last_place,
        row_number() OVER (
            PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id NULLS FIRST
        ) AS place
    FROM gold_fact_transactions
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS streak
    FROM placed
    WHERE is_failed = 1
)
SELECT account_id, first(transaction_id ORDER BY place) AS first_transaction_id,
    min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at,
    count(*) AS failure_count, max(place) = max(last_place) AS is_open
FROM failures
GROUP BY account_id, streak
HAVING count(*) >= 3
