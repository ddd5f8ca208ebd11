SELECT r.feed, file_name, r.place AS line_number, len(h.fields)::INT AS expected_fields,
    len(r.fields)::INT AS found_fields, r.text AS raw_line
FROM landed_lines AS r JOIN landed_lines AS h USING (file_name)
WHERE h.line = 1 AND len(r.fields) <> len(h.fields)
