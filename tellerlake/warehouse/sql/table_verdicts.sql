-- Which feed's records, with which verdict, each silver table and dimension holds.
SELECT 'silver_' || feed || suffix AS table_name, feed, verdict
FROM (VALUES ('customers'), ('branches'), ('accounts'), ('transactions')) AS feeds(feed),
    (VALUES ('', true), ('_quarantine', false)) AS outcomes(suffix, verdict)
WHERE NOT (feed = 'transactions' AND verdict)
UNION ALL
VALUES ('gold_dim_customer', 'customers', true), ('gold_dim_branch', 'branches', true),
    ('gold_dim_account', 'accounts', true)
