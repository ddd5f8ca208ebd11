WITH people AS (
    SELECT *, lower(first_name || ' ' || last_name) AS name FROM silver_customers
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, date_of_birth,
        a.name AS x, b.name AS y, a.email = b.email AS same_email
    FROM people AS a JOIN people AS b USING (date_of_birth)
    WHERE a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b, date_of_birth, (x <> y)::INT AS name_distance, same_email
FROM pairs
WHERE list_bool_or([
    left(x, n) = left(y, n)
        AND (x[n + 2:] = y[n + 2:] OR x[n + 1:] = y[n + 2:] OR x[n + 2:] = y[n + 1:])
    FOR n IN range(length(x) + 1)
])
