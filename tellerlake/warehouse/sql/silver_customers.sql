SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth
FROM silver_customers_stg
WHERE is_valid_record
