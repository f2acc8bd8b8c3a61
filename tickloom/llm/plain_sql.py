"""Reference DuckDB queries over the corpus tables. Tests compare the corresponding plans' output against them."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
places AS (
    SELECT *, list(word) OVER (PARTITION BY copy ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, copy, least(len(words), 13) AS size,
               unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, row_number() OVER () AS copy FROM texts)
    )
),
windows AS (
    SELECT DISTINCT id AS item_id, size, ahead AS run FROM places WHERE is_item AND len(ahead) = size
),
occurrences AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS place
    FROM (
        SELECT id, place, ahead[:sizes.size] AS run
        FROM places, (SELECT DISTINCT size FROM windows) AS sizes
        WHERE NOT is_item
    )
    JOIN windows USING (run)
),
hits AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM occurrences
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

BASE_MEASUREMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
