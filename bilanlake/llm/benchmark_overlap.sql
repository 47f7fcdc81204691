-- The words of each document that lie in a window of 13 words from the benchmark.
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM words WHERE doc_id IS NULL AND words != []
), windows AS (
    SELECT doc_id, item, width,
           unnest([{'start': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}
                   FOR i IN range(1, len(words) - width + 2)], recursive := true)
    FROM words, widths
    WHERE doc_id IS NOT NULL OR width = least(len(words), 13)
), hit_words AS (
    SELECT d.doc_id, b.item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows b USING (phrase)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
