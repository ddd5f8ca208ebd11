SELECT row_id, account_id, is_valid_account FROM judged_transactions
