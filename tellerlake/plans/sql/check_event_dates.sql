SELECT row_id, transaction_date, transaction_timestamp, is_valid_dates FROM judged_transactions
