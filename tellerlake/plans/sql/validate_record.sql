SELECT row_id, COLUMNS('^is_valid_') FROM judged_accounts
