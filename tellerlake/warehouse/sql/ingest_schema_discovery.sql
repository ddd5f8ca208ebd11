WITH names AS (
    SELECT feed, file_name, unnest(fields) AS column_name,
        rank() OVER (PARTITION BY feed ORDER BY landed_at, file_name) AS place
    FROM landed_lines
    WHERE line = 1
)
SELECT feed, column_name, 'string' AS data_type, count(*) AS file_count,
    arg_min(file_name, place) AS first_file, min(place) > 1 AS is_added
FROM names
GROUP BY feed, column_name
