SELECT file_path, position, header_text, column_name, list_contains(names, lower(column_name)) AS is_declared
FROM file_headers JOIN file_statuses USING (file_path) JOIN declared_columns USING (table_name)
WHERE status = 'sound'
