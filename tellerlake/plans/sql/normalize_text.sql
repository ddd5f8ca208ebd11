SELECT row_id, first_name, last_name, email, phone, address FROM judged_customers
