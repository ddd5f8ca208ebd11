SELECT account_id,
    sum(if(transaction_type IN ('Deposit', 'Interest Credit'), amount, 0)) AS total_inflow,
    sum(if(transaction_type IN ('Withdrawal', 'Payment', 'Fee'), amount, 0)) AS total_outflow,
    sum(if(transaction_type = 'Transfer', amount, 0)) AS total_transfer,
    count(*) AS transaction_count, max(transaction_timestamp) AS last_transaction_at
FROM gold_fact_transactions
GROUP BY account_id
