SELECT *, (DATE '2025-01-01' - opening_date)::INT AS days_since_opening,
    TIMESTAMPTZ '2025-01-01' AS dim_updated_at
FROM silver_branches
