SELECT * FROM scan_table_snapshot WHERE run = 1
UNION ALL
SELECT 2, count(*), max(ingestion_date) FROM raw_accounts WHERE ingestion_date > '2024-07-01'
