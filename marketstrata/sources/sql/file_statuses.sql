-- Whether each file is sound, malformed, empty or unknown.
WITH shapes AS (
    SELECT file_path, count(*) - 1 AS data_records, bool_and(is_covered) AND min(width) = max(width) AS is_regular
    FROM (SELECT file_path, record, is_covered, count(*) AS width FROM file_fields GROUP BY ALL)
    GROUP BY ALL
), names AS (
    SELECT file_path,
           count(DISTINCT column_name) FILTER (column_name NOT IN ('', '_LOADED_AT', '_SOURCE_FILE')) = count(*)
               AS is_named
    FROM file_headers GROUP BY ALL
)
SELECT file_path, drop_id, file_name, table_name,
       CASE WHEN table_name IS NULL THEN 'unknown' WHEN content = '' THEN 'empty'
            WHEN is_regular AND is_named THEN 'sound' ELSE 'malformed' END AS status,
       if(status = 'sound', data_records, NULL) AS record_count
FROM csv_files LEFT JOIN expected_files USING (file_name)
LEFT JOIN shapes USING (file_path) LEFT JOIN names USING (file_path)
