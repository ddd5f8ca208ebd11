WITH marked AS (
    SELECT *, transaction_timestamp - INTERVAL 30 MINUTE
        > lag(transaction_timestamp) OVER (PARTITION BY account_id ORDER BY transaction_timestamp)
        AS opens
    FROM gold_fact_transactions
    WHERE transaction_channel <> 'System'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY transaction_timestamp)
        AS session
    FROM marked
)
SELECT account_id,
    min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
    count(*) AS transaction_count, sum(is_failed)::BIGINT AS failed_count,
    sum(if(is_successful = 1, amount, 0)) AS completed_value
FROM numbered
GROUP BY account_id, session
