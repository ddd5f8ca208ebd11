SELECT transaction_id, account_id, customer_id, branch_id, transaction_status, amount,
    transaction_date, fact_loaded_at
FROM two_run_fact
