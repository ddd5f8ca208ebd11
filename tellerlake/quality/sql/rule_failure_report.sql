WITH rules AS (
    SELECT feed, 'is_valid_' || unnest(names) AS rule_name,
        generate_subscripts(names, 1)::INT AS priority
    FROM (VALUES
        ('customers', ['customer_id', 'email', 'name', 'date']),
        ('branches', ['branch_id', 'branch_type', 'date']),
        ('accounts',
            ['customer', 'branch', 'account_type', 'account_status', 'dates', 'status_date']),
        ('transactions',
            ['account', 'transaction_type', 'transaction_status', 'channel', 'amount', 'dates'])
    ) AS listed(feed, names)
), records AS (
    SELECT 'customers' AS feed, [*COLUMNS('^is_valid_[^r]')] AS flags FROM silver_customers_stg
    UNION ALL SELECT 'branches', [*COLUMNS('^is_valid_[^r]')] FROM silver_branches_stg
    UNION ALL SELECT 'accounts', [*COLUMNS('^is_valid_[^r]')] FROM silver_accounts_stg
    UNION ALL SELECT 'transactions', [*COLUMNS('^is_valid_[^r]')] FROM silver_transactions_stg
)
SELECT feed, rule_name, priority, count(flags) AS checked_rows,
    count(*) FILTER (NOT flags[priority]) AS failed_rows,
    count(flags) FILTER (flags[priority] IS NULL) AS unknown_rows,
    count(*) FILTER (list_position(flags, false) = priority) AS first_failure_rows,
    count(*) FILTER (NOT flags[priority] AND len([f FOR f IN flags IF f]) = len(flags) - 1)
        AS only_failure_rows
FROM rules LEFT JOIN records USING (feed)
GROUP BY feed, rule_name, priority
