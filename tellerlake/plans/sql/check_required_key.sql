SELECT row_id, customer_id, is_valid_customer_id FROM judged_customers
