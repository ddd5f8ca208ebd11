SELECT row_id, left(email, 2) || '***@' || regexp_extract(email, '(?s)@(.*)', 1) AS email
FROM judged_customers
