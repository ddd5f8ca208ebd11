SELECT transaction_id, account_id, transaction_timestamp,
    count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
    (sum(is_failed) OVER last_day)::BIGINT AS failed_24h,
    sum(if(is_successful = 1 AND amount < 1e15, as_cents(amount), 0)) OVER last_day
        AS completed_amount_24h
FROM gold_fact_transactions
WINDOW
    last_hour AS (
        PARTITION BY account_id ORDER BY epoch_us(transaction_timestamp) RANGE 3599999999 PRECEDING
    ),
    last_day AS (
        PARTITION BY account_id ORDER BY epoch_us(transaction_timestamp) RANGE 86399999999 PRECEDING
    )
