WITH delays AS (
    SELECT ingestion_date::DATE AS load_date, transaction_date,
        (ingestion_date::DATE - transaction_date)::INT AS delay
    FROM silver_transactions_stg
    WHERE is_valid_record
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
    count(DISTINCT transaction_date) AS dates_touched,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days,
    max(delay) AS max_delay_days
FROM delays
GROUP BY load_date
