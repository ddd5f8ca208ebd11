SELECT row_id, transaction_date, transaction_timestamp,
    year(transaction_date)::INT AS transaction_year,
    quarter(transaction_date)::INT AS transaction_quarter,
    month(transaction_date)::INT AS transaction_month,
    (dayofweek(transaction_date) + 1)::INT AS transaction_day_of_week,
    hour(transaction_timestamp)::INT AS transaction_hour
FROM judged_transactions
