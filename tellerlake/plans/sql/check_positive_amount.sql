SELECT row_id, amount, is_valid_amount FROM judged_transactions
