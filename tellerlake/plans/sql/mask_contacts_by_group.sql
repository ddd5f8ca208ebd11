SELECT 'analyst' AS caller, customer_id, full_name, email, phone FROM gold_dim_customer
UNION ALL
SELECT 'engineer', customer_id, first_name || ' ' || last_name, email, phone FROM silver_customers
