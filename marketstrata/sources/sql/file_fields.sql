-- Every field of every file, with the separator after it. Bytes that no token covers mark a broken file.
WITH ended AS (
    SELECT file_path, if(ends_with(content, chr(10)), content, content || chr(13) || chr(10)) AS text
    FROM csv_files
), split AS (
    SELECT file_path, strlen(text) AS file_bytes,
           regexp_extract_all(text, ' *(?:"(?:[^"]|"")*" *|(?:[^", \n][^,\n]*?)??)(?:,|\r?\n)') AS tokens
    FROM ended
), tokens AS (
    SELECT file_path, file_bytes, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split
), numbered AS (
    SELECT *, trim(regexp_replace(token, '(,|\r?\n)$', ''), ' ') AS written,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record
    FROM tokens
)
SELECT file_path, record, (row_number() OVER (PARTITION BY file_path, record ORDER BY place))::INT AS position,
       if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) AS text,
       sum(strlen(token)) OVER (PARTITION BY file_path) = file_bytes AS is_covered
FROM numbered
