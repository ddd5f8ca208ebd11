WITH reasons AS (
    SELECT *, if(arrival = 1, quarantine_reason, NULL) AS reason FROM judged_records
), counted AS (
    SELECT *, count(reason) OVER (PARTITION BY feed, file_name, reason) AS frequency FROM reasons
)
SELECT feed, file_name, min(ingestion_date) AS first_ingested_at,
    count(*) AS raw_rows, count(*) FILTER (arrival > 1) AS duplicate_rows,
    count(*) FILTER (arrival = 1 AND is_valid_record) AS valid_rows,
    count(reason) AS quarantined_rows,
    count(*) FILTER (arrival = 1 AND is_valid_record IS NULL) AS undecided_rows,
    count(reason) / count(*) AS reject_rate,
    first(reason ORDER BY frequency DESC, reason) AS top_reason
FROM counted
GROUP BY feed, file_name
