SELECT 1 AS run, count(*) AS row_count, max(ingestion_date) AS last_ingested_at
FROM raw_accounts
WHERE ingestion_date <= '2024-07-01'
UNION ALL SELECT 2, count(*), max(ingestion_date) FROM raw_accounts
