SELECT row_id, first_name, last_name, is_valid_name FROM judged_customers
