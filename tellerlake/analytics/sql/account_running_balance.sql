SELECT account_id, row_number() OVER ledger AS posting_number, transaction_id, transaction_date,
    signed_amount, sum(signed_amount) OVER ledger AS balance
FROM postings
WINDOW ledger AS (
    PARTITION BY account_id
    ORDER BY transaction_date, transaction_timestamp, transaction_id NULLS FIRST
)
