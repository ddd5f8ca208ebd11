SELECT feed, count(row_id) AS raw_rows, count(*) FILTER (arrival > 1) AS duplicate_rows,
    count(*) FILTER (arrival = 1 AND is_valid_record) AS valid_rows,
    count(*) FILTER (arrival = 1 AND NOT is_valid_record) AS quarantined_rows,
    count(*) FILTER (arrival = 1 AND is_valid_record IS NULL) AS undecided_rows
FROM (SELECT DISTINCT feed FROM known_columns) LEFT JOIN judged_records USING (feed)
GROUP BY feed
