SELECT row_id, date_of_birth, is_valid_date FROM judged_customers
