SELECT * EXCLUDE arrival FROM judged_customers WHERE arrival = 1
