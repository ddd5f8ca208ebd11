SELECT row_id, transaction_channel, is_valid_channel FROM judged_transactions
