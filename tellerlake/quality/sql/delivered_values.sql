-- Every value of the raw feeds, one per row.
SELECT 'customers' AS feed, row_id, column_name, value
FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_id, file_name, file_path, ingestion_date, update_date))
))
UNION ALL
SELECT 'branches' AS feed, row_id, column_name, value
FROM raw_branches UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_id, file_name, file_path, ingestion_date, update_date))
))
UNION ALL
SELECT 'accounts' AS feed, row_id, column_name, value
FROM raw_accounts UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_id, file_name, file_path, ingestion_date, update_date))
))
UNION ALL
SELECT 'transactions' AS feed, row_id, column_name, value
FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_id, file_name, file_path, ingestion_date, update_date))
))
