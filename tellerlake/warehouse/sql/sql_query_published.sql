SELECT quarantine_reason, count(*) AS row_count FROM silver_accounts_quarantine GROUP BY ALL
