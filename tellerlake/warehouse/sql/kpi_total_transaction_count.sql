SELECT count(transaction_id) AS total_successful_transaction FROM completed_transactions
