-- The folder in file_path differs from run to run, so only the name is stated here.
SELECT * EXCLUDE row_id FROM landed_accounts
