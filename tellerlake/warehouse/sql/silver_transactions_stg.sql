SELECT * EXCLUDE arrival FROM judged_transactions WHERE arrival = 1
