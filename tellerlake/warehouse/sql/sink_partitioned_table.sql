SELECT transaction_date, count(*) AS row_count FROM gold_fact_transactions GROUP BY ALL
