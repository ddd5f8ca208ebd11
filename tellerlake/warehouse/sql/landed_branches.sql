SELECT row_id,
    record['branch_id'] AS branch_id, record['branch_name'] AS branch_name, record['city'] AS city,
    record['state'] AS state, record['region'] AS region, record['branch_type'] AS branch_type,
    record['branch_status'] AS branch_status, record['opening_date'] AS opening_date,
    file_name, file_path, ingestion_date, update_date
FROM landed_records
WHERE feed = 'branches'
