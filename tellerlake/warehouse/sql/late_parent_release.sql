SELECT feed, row_id, record_key, held_for AS old_reason
FROM two_run_outcomes
WHERE is_valid_record AND NOT verdict
