-- Every account record, cleaned and judged, with its place among the records of its id.
WITH cleaned AS (
    SELECT row_id, trimmed(account_id) AS account_id,
        trimmed(customer_id) AS customer_id, trimmed(branch_id) AS branch_id,
        title_case(account_type) AS account_type, title_case(account_status) AS account_status,
        as_date(opening_date) AS opening_date, as_date(closing_date) AS closing_date,
        upper(trimmed(currency)) AS currency, title_case(account_tier) AS account_tier,
        as_number(interest_rate) AS interest_rate,
        file_name, file_path, ingestion_date, update_date
    FROM raw_accounts
), flagged AS (
    SELECT *,
        (customer_id IN (SELECT customer_id FROM silver_customers)) IS TRUE AS is_valid_customer,
        (branch_id IN (SELECT branch_id FROM silver_branches)) IS TRUE AS is_valid_branch,
        account_type IN ('Savings', 'Current', 'Salary', 'Business') AS is_valid_account_type,
        account_status IN ('Active', 'Dormant', 'Closed') AS is_valid_account_status,
        (opening_date <= '2025-01-01') IS TRUE AND (closing_date < opening_date) IS NOT TRUE
            AS is_valid_dates,
        (account_status = 'Closed' AND closing_date IS NULL
            OR account_status = 'Active' AND closing_date IS NOT NULL) IS NOT TRUE
            AS is_valid_status_date
    FROM cleaned
)
SELECT *,
    is_valid_customer AND is_valid_branch AND is_valid_account_type AND is_valid_account_status
        AND is_valid_dates AND is_valid_status_date AS is_valid_record,
    CASE false
        WHEN is_valid_customer THEN 'Customer ID not found in customers table'
        WHEN is_valid_branch THEN 'Branch ID not found in branches table'
        WHEN is_valid_account_type THEN 'Invalid account type'
        WHEN is_valid_account_status THEN 'Invalid account status'
        WHEN is_valid_dates THEN 'Invalid account dates (opening/closing date)'
        WHEN is_valid_status_date THEN 'Account status and closing date mismatch'
    END AS quarantine_reason,
    row_number() OVER (PARTITION BY account_id ORDER BY ingestion_date, row_id) AS arrival
FROM flagged
