SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth, row_id
FROM judged_customers
WHERE is_valid_record
QUALIFY arrival = max(arrival) OVER (PARTITION BY customer_id)
