WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_timestamp)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM gold_fact_transactions
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, transaction_channel,
    count(*) AS transaction_count, sum(is_failed)::BIGINT AS failed_count,
    avg(is_failed) AS failure_rate, sum(if(is_successful = 1, amount, 0)) AS completed_value
FROM placed
GROUP BY window_start, transaction_channel
