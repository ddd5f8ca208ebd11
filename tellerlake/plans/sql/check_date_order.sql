SELECT row_id, opening_date, closing_date, is_valid_dates FROM judged_accounts
