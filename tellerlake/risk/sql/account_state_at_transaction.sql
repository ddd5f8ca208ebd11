WITH versions AS (
    FROM judged_accounts
    WHERE is_valid_record
    QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, ingestion_date)
)
SELECT transaction_id, f.account_id, transaction_timestamp,
    row_id AS version_row_id, account_status, account_tier, interest_rate
FROM gold_fact_transactions AS f
ASOF LEFT JOIN versions AS v
    ON v.account_id = f.account_id AND transaction_timestamp >= ingestion_date
