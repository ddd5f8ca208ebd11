SELECT customer_id, first_name || ' ' || last_name AS full_name,
    left(email, 2) || '***@' || split_part(email, '@', 2) AS email,
    '******' || right(phone, 4) AS phone,
    address, date_of_birth, TIMESTAMPTZ '2025-01-01' AS dim_updated_at
FROM silver_customers
