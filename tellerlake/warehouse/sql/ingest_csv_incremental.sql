SELECT feed, ingestion_date, count(DISTINCT file_name) AS file_count, count(*) AS row_count
FROM landed_records
GROUP BY ALL
