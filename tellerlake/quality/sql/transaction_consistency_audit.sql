SELECT transaction_id, account_id,
    (transaction_date < opening_date) IS TRUE AS before_opening,
    (transaction_date > closing_date) IS TRUE AS after_closing,
    account_status = 'Dormant' AS on_dormant_account,
    (f.currency <> a.currency) IS TRUE AS currency_mismatch,
    transaction_timestamp::DATE <> transaction_date AS date_mismatch
FROM gold_fact_transactions AS f JOIN gold_dim_account AS a USING (account_id)
WHERE before_opening OR after_closing OR on_dormant_account OR currency_mismatch OR date_mismatch
