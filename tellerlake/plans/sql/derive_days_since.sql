SELECT branch_id, opening_date, days_since_opening FROM gold_dim_branch
