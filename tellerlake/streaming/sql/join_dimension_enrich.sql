SELECT row_id, transaction_id, t.account_id, customer_id, branch_id, account_type
FROM judged_transactions AS t
LEFT JOIN silver_accounts AS a ON a.account_id = t.account_id
