SELECT row_id, amount AS raw_value, as_number(amount) AS amount FROM raw_transactions
