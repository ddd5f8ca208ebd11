SELECT feed, row_id, column_name, value AS raw_value
FROM delivered_values
WHERE value IS NOT NULL AND CASE
    WHEN column_name IN ('date_of_birth', 'opening_date', 'closing_date', 'transaction_date')
        THEN as_date(value) IS NULL
    WHEN column_name IN ('transaction_timestamp', 'created_at') THEN as_timestamp(value) IS NULL
    WHEN column_name IN ('amount', 'interest_rate') THEN as_number(value) IS NULL
END
