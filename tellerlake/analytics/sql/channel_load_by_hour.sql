SELECT transaction_day_of_week, transaction_hour,
    count(*) FILTER (transaction_channel = 'Mobile') AS mobile_count,
    count(*) FILTER (transaction_channel = 'Internet Banking') AS internet_banking_count,
    count(*) FILTER (transaction_channel = 'Branch') AS branch_count,
    count(*) FILTER (transaction_channel = 'ATM') AS atm_count,
    count(*) FILTER (transaction_channel = 'System') AS system_count,
    count(account_id) AS transaction_count,
    avg(is_failed) AS failure_rate, avg((transaction_status = 'Reversed')::INT) AS reversal_rate
FROM (
    SELECT (range // 24 + 1)::INT AS transaction_day_of_week, (range % 24)::INT AS transaction_hour
    FROM range(168)
)
LEFT JOIN gold_fact_transactions USING (transaction_day_of_week, transaction_hour)
GROUP BY transaction_day_of_week, transaction_hour
