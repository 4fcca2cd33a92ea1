"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
    UNION ALL
    SELECT worded.*, size
    FROM worded
    JOIN (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item) AS sizes
        ON size BETWEEN 1 AND len(words)
    WHERE NOT is_item
), placed AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS first_word
    FROM (SELECT *, row_number() OVER () AS text_no FROM sized)
), windows AS (
    SELECT *, array_to_string((list(word) OVER ahead)[: size], ' ') AS phrase
    FROM placed
    WINDOW ahead AS (
        PARTITION BY text_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    QUALIFY count(*) OVER ahead >= size
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.first_word, d.first_word + d.size)) AS word
    FROM windows AS d JOIN windows AS i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE NOT is_item
"""
