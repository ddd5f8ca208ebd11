WITH changes AS (
    SELECT *, coalesce(as_timestamp(updated_at), ingestion_date) AS valid_from,
        row(first_name, last_name, email, phone, address, date_of_birth) AS details
    FROM judged_customers
    WHERE is_valid_record
), counting AS (
    FROM changes QUALIFY arrival = max(arrival) OVER (PARTITION BY customer_id, valid_from)
), starts AS (
    FROM counting
    QUALIFY details
        IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth,
    (row_number() OVER timeline)::INT AS version,
    valid_from, lead(valid_from) OVER timeline AS valid_to,
    lead(valid_from) OVER timeline IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
