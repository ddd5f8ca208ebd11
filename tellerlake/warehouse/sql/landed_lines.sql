-- Each non-blank line of each landed file as a list of fields. Line 1 is the header.
WITH lines AS (
    SELECT feed, file_name, landed_at, modified_at,
        rtrim(unnest(texts), chr(13)) AS text, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, string_split(ltrim(content, chr(65279)), chr(10)) AS texts FROM landing_files)
)
SELECT feed, file_name, landed_at, modified_at, place, text,
    row_number() OVER (PARTITION BY file_name ORDER BY place) AS line,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
FROM lines
WHERE trim(text, ' ' || chr(9)) <> ''
