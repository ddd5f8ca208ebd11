-- The folder in file_path differs from run to run, so only the name is stated here.
SELECT feed, file_name, file_path, ingestion_date, update_date, count(*) AS row_count
FROM landed_records
GROUP BY ALL
