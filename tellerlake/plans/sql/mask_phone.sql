SELECT row_id, '******' || right(phone, 4) AS phone FROM judged_customers
