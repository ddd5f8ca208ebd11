SELECT * FROM gold_fact_transactions WHERE transaction_status = 'Completed'
