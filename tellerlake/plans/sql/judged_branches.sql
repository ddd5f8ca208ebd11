-- Every branch record, cleaned and judged, with its place among the records of its id.
WITH cleaned AS (
    SELECT row_id, branch_id, title_case(branch_name) AS branch_name,
        title_case(city) AS city, title_case(state) AS state, title_case(region) AS region,
        branch_type, title_case(branch_status) AS branch_status,
        as_date(opening_date) AS opening_date,
        file_name, file_path, ingestion_date, update_date
    FROM raw_branches
), flagged AS (
    SELECT *,
        coalesce(branch_id, '') <> '' AS is_valid_branch_id,
        (branch_type IN ('Metro', 'Semi-Urban', 'Urban', 'Rural')) IS TRUE AS is_valid_branch_type,
        (opening_date BETWEEN '1900-01-01' AND '2025-01-01') IS NOT FALSE AS is_valid_date
    FROM cleaned
)
SELECT *,
    is_valid_branch_id AND is_valid_branch_type AND is_valid_date AS is_valid_record,
    CASE false
        WHEN is_valid_branch_id THEN 'Invalid or missing branch_id'
        WHEN is_valid_branch_type THEN 'Invalid branch type'
        WHEN is_valid_date THEN 'Invalid date of birth'
    END AS quarantine_reason,
    row_number() OVER (PARTITION BY branch_id ORDER BY ingestion_date, row_id) AS arrival
FROM flagged
