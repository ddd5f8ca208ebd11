WITH records AS (
    SELECT 'customers' AS feed, row_id, customer_id AS record_key, arrival, to_json(r) AS record
    FROM judged_customers AS r
    UNION ALL SELECT 'branches', row_id, branch_id, arrival, to_json(r) FROM judged_branches AS r
    UNION ALL SELECT 'accounts', row_id, account_id, arrival, to_json(r) FROM judged_accounts AS r
    UNION ALL
    SELECT 'transactions', row_id, transaction_id, arrival, to_json(r) FROM judged_transactions AS r
)
SELECT d.feed, d.row_id, d.record_key, k.row_id AS kept_row_id,
    coalesce(string_agg(column_name, ',' ORDER BY column_name)
        FILTER ((d.record ->> column_name) IS DISTINCT FROM (k.record ->> column_name)), '')
        AS changed_columns
FROM records AS d
JOIN records AS k ON k.feed = d.feed AND k.record_key IS NOT DISTINCT FROM d.record_key
JOIN known_columns AS c ON c.feed = d.feed
WHERE d.arrival > 1 AND k.arrival = 1
GROUP BY d.feed, d.row_id, d.record_key, k.row_id
