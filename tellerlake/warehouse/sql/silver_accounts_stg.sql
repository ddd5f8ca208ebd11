SELECT * EXCLUDE arrival FROM judged_accounts WHERE arrival = 1
