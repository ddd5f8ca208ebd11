WITH numbers AS (
    SELECT 'kpi_total_transaction_value' AS table_name, 'all' AS row_key, column_name, number_value
    FROM kpi_total_transaction_value
    UNPIVOT INCLUDE NULLS (number_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'kpi_total_transaction_count', 'all', 'total_successful_transaction',
        total_successful_transaction
    FROM kpi_total_transaction_count
    UNION ALL
    SELECT 'kpi_account_outflow_inflow', account_id, column_name, number_value
    FROM kpi_account_outflow_inflow
    UNPIVOT (number_value FOR column_name IN (COLUMNS(* EXCLUDE account_id)))
    UNION ALL
    SELECT 'kpi_transaction_by_month', transaction_month::VARCHAR, column_name, number_value
    FROM kpi_transaction_by_month
    UNPIVOT (number_value FOR column_name IN (COLUMNS(* EXCLUDE transaction_month)))
)
SELECT *, NULL AS text_value FROM numbers
UNION ALL
SELECT 'silver_accounts_quarantine', account_id, 'quarantine_reason', NULL, quarantine_reason
FROM silver_accounts_quarantine
UNION ALL
SELECT 'silver_branches_quarantine', branch_id, 'quarantine_reason', NULL, quarantine_reason
FROM silver_branches_quarantine
