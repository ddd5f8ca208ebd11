SELECT row_id, transaction_status,
    if(transaction_status = 'Completed', 1, 0) AS is_successful,
    if(transaction_status = 'Failed', 1, 0) AS is_failed
FROM judged_transactions
