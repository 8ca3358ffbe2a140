WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward, lead(word, 4) OVER onward
    ) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), shingled AS (
    SELECT doc_id, coalesce(list_sort(list(shingle) FILTER (shingle IS NOT NULL)), []) AS shingles
    FROM split LEFT JOIN runs USING (doc_id)
    GROUP BY doc_id
), classes AS (
    SELECT *, CASE WHEN len(shingles) = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY shingles) END AS class_id
    FROM shingled
), entries AS (
    SELECT class_id, len(shingles) AS size, unnest(shingles) AS shingle FROM classes WHERE doc_id = class_id
), links AS (
    SELECT one.class_id AS a, other.class_id AS b
    FROM entries one JOIN entries other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(class_id, target) AS (
    SELECT DISTINCT class_id, class_id FROM classes
    UNION
    SELECT b, target FROM reached JOIN links ON class_id = a WHERE target < b
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, class_id
FROM classes JOIN (SELECT class_id, min(target) AS component_id FROM reached GROUP BY class_id) USING (class_id)
