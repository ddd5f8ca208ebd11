SELECT *,
    if(transaction_type IN ('Deposit', 'Interest Credit'), as_cents(amount), -as_cents(amount))
        AS signed_amount
FROM completed_transactions
WHERE transaction_type <> 'Transfer' AND amount < 1e15
