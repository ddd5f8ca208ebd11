SELECT printf('load-%09d', (ingestion_date > '2024-07-01')::INT) AS load_id, count(*) AS row_count
FROM raw_accounts
GROUP BY ALL
