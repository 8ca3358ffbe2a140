WITH texts AS (
    SELECT
        doc_id,
        coalesce(source, '') AS host,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
), filled_lines AS (
    SELECT
        *,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed,
        lower(regexp_replace(regexp_replace(trimmed, '[ \t]+', ' ', 'g'), '[0-9]+', '0', 'g')) AS form
    FROM (SELECT doc_id, host, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), boilerplate AS (
    SELECT host, form, true AS removed
    FROM filled_lines
    GROUP BY host, form
    HAVING count(DISTINCT doc_id) > 5
), line_totals AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS duplicates,
        count(removed) AS lines_removed,
        sum(length(line) + 1) FILTER (removed) AS chars_removed
    FROM filled_lines LEFT JOIN boilerplate USING (host, form)
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        length(body) AS chars,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
        coalesce(lines_removed, 0) AS n_lines_removed,
        greatest(length(body) - coalesce(chars_removed, 0), 0)::BIGINT AS chars_left
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND (n_lines_removed = 0 OR chars_left >= greatest(100, 0.3::DOUBLE * chars)) AS kept,
    n_lines_removed, chars_left
FROM measured
