SELECT row_id, quarantine_reason FROM judged_transactions
