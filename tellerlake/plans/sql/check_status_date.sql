SELECT row_id, account_status, closing_date, is_valid_status_date FROM judged_accounts
