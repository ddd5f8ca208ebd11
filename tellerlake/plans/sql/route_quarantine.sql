SELECT row_id, account_id, file_name, quarantine_reason,
    TIMESTAMPTZ '2025-01-01' AS quarantine_timestamp
FROM judged_accounts
WHERE NOT is_valid_record
