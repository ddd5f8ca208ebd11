SELECT * FROM completed_transactions WHERE transaction_type = 'Payment' AND merchant_name <> ''
