WITH all_words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), item_words AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM all_words WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS run
    FROM item_words
), document_windows AS (
    SELECT doc_id, place, ten_words[:width] AS run
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ten_words
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM all_words)
        WHERE doc_id IS NOT NULL
    ), (SELECT DISTINCT width FROM item_words)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
        FROM document_windows JOIN item_windows USING (run)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM all_words LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
