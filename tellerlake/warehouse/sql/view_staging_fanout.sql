SELECT is_valid_record, count(*) AS row_count FROM silver_accounts_stg GROUP BY ALL
