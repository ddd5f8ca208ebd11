SELECT * EXCLUDE arrival FROM judged_branches WHERE arrival = 1
