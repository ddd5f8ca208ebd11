SELECT f.* REPLACE (loaded_at AS fact_loaded_at)
FROM gold_fact_transactions AS f
JOIN two_run_outcomes ON record_key IS NOT DISTINCT FROM transaction_id
WHERE feed = 'transactions' AND verdict
