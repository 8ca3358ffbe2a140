-- Each value of each sound file, with the column that it is loaded into.
SELECT table_name, file_path, record, lower(column_name) AS name, nullif(nullif(text, ''), 'NULL') AS value
FROM file_fields JOIN file_headers USING (file_path, position) JOIN file_statuses USING (file_path)
WHERE status = 'sound' AND record > 0
