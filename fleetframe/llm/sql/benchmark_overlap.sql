WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, width, len(words) AS n_words, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, widths
), hits AS (
    SELECT doc.doc_id, item.item_id::varchar AS item, unnest(range(doc.first, doc.first + doc.width)) AS position
    FROM runs AS doc JOIN runs AS item USING (run)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND item.width = least(item.n_words, 10)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
