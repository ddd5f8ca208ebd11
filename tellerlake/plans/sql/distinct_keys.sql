SELECT DISTINCT account_id FROM judged_accounts WHERE is_valid_record AND account_id IS NOT NULL
