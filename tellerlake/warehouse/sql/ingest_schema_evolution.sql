SELECT feed, column_name, file_name, count(*) AS row_count,
    count(record[column_name]) AS filled_count,
    min(record[column_name]) AS min_value, max(record[column_name]) AS max_value
FROM ingest_schema_discovery
ANTI JOIN known_columns USING (feed, column_name)
JOIN landed_records USING (feed)
GROUP BY feed, column_name, file_name
