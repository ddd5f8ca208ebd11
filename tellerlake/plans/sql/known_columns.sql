SELECT 'customers' AS feed, unnest([
    'customer_id', 'first_name', 'last_name', 'email', 'phone', 'address', 'date_of_birth',
    'updated_at'
]) AS column_name
UNION ALL
SELECT 'branches' AS feed, unnest([
    'branch_id', 'branch_name', 'city', 'state', 'region', 'branch_type', 'branch_status',
    'opening_date'
]) AS column_name
UNION ALL
SELECT 'accounts' AS feed, unnest([
    'account_id', 'customer_id', 'branch_id', 'account_type', 'account_status', 'opening_date',
    'closing_date', 'currency', 'account_tier', 'interest_rate'
]) AS column_name
UNION ALL
SELECT 'transactions' AS feed, unnest([
    'transaction_id', 'account_id', 'transaction_type', 'transaction_channel',
    'transaction_status', 'amount', 'currency', 'transaction_date', 'transaction_timestamp',
    'merchant_name', 'merchant_category', 'reference_number', 'created_at'
]) AS column_name
