SELECT row_id, email, is_valid_email FROM judged_customers
