SELECT row_id, concat_ws(' ', first_name, last_name) AS full_name FROM judged_customers
