-- Each landed record as a map from header names to values, numbered in order of arrival.
SELECT row_number() OVER (ORDER BY r.landed_at, file_name, r.line) AS row_id, r.feed,
    map(h.fields, list_resize(r.fields, len(h.fields))) AS record,
    file_name, file_name AS file_path,
    if(r.landed_at <= '2024-07-01', '2024-07-01', '2025-01-01')::TIMESTAMPTZ AS ingestion_date,
    r.modified_at AS update_date
FROM landed_lines AS r JOIN landed_lines AS h USING (file_name)
WHERE h.line = 1 AND r.line > 1
