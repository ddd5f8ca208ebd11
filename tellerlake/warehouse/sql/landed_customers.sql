SELECT row_id,
    record['customer_id'] AS customer_id, record['first_name'] AS first_name,
    record['last_name'] AS last_name, record['email'] AS email, record['phone'] AS phone,
    record['address'] AS address, record['date_of_birth'] AS date_of_birth,
    record['updated_at'] AS updated_at,
    file_name, file_path, ingestion_date, update_date
FROM landed_records
WHERE feed = 'customers'
