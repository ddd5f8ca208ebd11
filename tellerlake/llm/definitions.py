"""DuckDB SQL reference implementations used to validate some of the corpus jobs.

The queries expect ``documents`` and ``benchmark`` views, and require ``doc_id`` to be unique.
"""

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

REPEATED_PASSAGES = f"""
WITH split AS ({_WORDS_SQL}),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[n + 1:n + 35], ' ')
                   FOR n IN range(len(words) - 34)]) AS run
    FROM split),
starts AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM places),
marked AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_NGRAMS_SQL = "[array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]"

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
wanted AS (
    SELECT item_id, size, unnest({_NGRAMS_SQL}) AS run
    FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS place, unnest({_NGRAMS_SQL}) AS run
    FROM split JOIN (SELECT DISTINCT size FROM wanted) ON size <= len(words)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM runs JOIN wanted USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH split AS ({_WORDS_SQL}),
runs AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
           unnest([words[n + 1:n + 3] FOR n IN range(len(words) - 2)]) AS run
    FROM split),
repeats AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) FROM repeats),
measured AS (
    SELECT doc_id, whole, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words
    FROM split
    LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY 1) USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 2 * n_dup_lines <= len(lines)
           AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 5 * len(regexp_extract_all(whole, '\pL[^\x20\x09-\x0D]*')) >= 4 * n_words
           AND 2 * len(regexp_extract_all(whole, '\p{{Lu}}')) <= word_chars AS kept
FROM measured
"""
