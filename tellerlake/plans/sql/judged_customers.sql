-- Every customer record, cleaned and judged, with its place among the records of its id.
WITH cleaned AS (
    SELECT row_id, customer_id,
        title_case(first_name) AS first_name, title_case(last_name) AS last_name,
        lower(trimmed(email)) AS email, trimmed(phone) AS phone, trimmed(address) AS address,
        as_date(date_of_birth) AS date_of_birth, updated_at,
        file_name, file_path, ingestion_date, update_date
    FROM raw_customers
), flagged AS (
    SELECT *,
        coalesce(customer_id, '') <> '' AS is_valid_customer_id,
        regexp_matches(coalesce(email, ''), '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$')
            AS is_valid_email,
        coalesce(first_name, '') <> '' AND coalesce(last_name, '') <> '' AS is_valid_name,
        (date_of_birth BETWEEN '1900-01-01' AND '2025-01-01') IS NOT FALSE AS is_valid_date
    FROM cleaned
)
SELECT *,
    is_valid_customer_id AND is_valid_email AND is_valid_name AND is_valid_date AS is_valid_record,
    CASE false
        WHEN is_valid_customer_id THEN 'Invalid or missing customer_id'
        WHEN is_valid_email THEN 'Invalid email format'
        WHEN is_valid_name THEN 'Missing or invalid name'
        WHEN is_valid_date THEN 'Invalid date of birth'
    END AS quarantine_reason,
    row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date, row_id) AS arrival
FROM flagged
