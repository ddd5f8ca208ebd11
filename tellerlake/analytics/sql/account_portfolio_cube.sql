SELECT grouping(account_type, account_tier, account_status)::INT AS rolled_up,
    account_type, account_tier, account_status,
    count(*) AS account_count, count(DISTINCT customer_id) AS customer_count,
    avg(interest_rate) AS avg_interest_rate, avg(account_age_days) AS avg_age_days
FROM gold_dim_account
GROUP BY CUBE (account_type, account_tier, account_status)
HAVING count(*) > 0
