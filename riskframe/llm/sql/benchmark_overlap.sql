WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_starts AS (
    SELECT id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
    FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT id::VARCHAR AS item_id, size, words[start:start + size - 1] AS phrase FROM item_starts
), document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split WHERE kind = 'document'
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM document_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM runs JOIN windows ON word = phrase[1] AND run[1:size] = phrase
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON id = found.doc_id
WHERE kind = 'document'
