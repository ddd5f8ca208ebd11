SELECT
    CASE grouping(region, state, city, branch_id)
        WHEN 0 THEN 'branch' WHEN 1 THEN 'city' WHEN 3 THEN 'state' WHEN 7 THEN 'region'
        ELSE 'total'
    END AS geo_level,
    region, state, city, branch_id,
    count(*) AS transaction_count, sum(is_failed)::BIGINT AS failed_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(if(is_successful = 1, amount, 0)) AS completed_value
FROM gold_fact_transactions JOIN gold_dim_branch USING (branch_id)
GROUP BY ROLLUP (region, state, city, branch_id)
HAVING count(*) > 0
