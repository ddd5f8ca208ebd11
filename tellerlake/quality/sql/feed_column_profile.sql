WITH counted AS (
    SELECT *, count(value) OVER (PARTITION BY feed, column_name, value) AS frequency
    FROM known_columns LEFT JOIN delivered_values USING (feed, column_name)
)
SELECT feed, column_name, count(row_id) AS row_count, count(row_id) - count(value) AS null_count,
    count(*) FILTER (trimmed(value) = '') AS blank_count,
    count(*) FILTER (trimmed(value) <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY feed, column_name
