SELECT transaction_id, account_id, amount FROM completed_transactions
