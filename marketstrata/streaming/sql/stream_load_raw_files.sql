SELECT file_path, table_name, status, ifnull(record_count, 0) AS rows_loaded FROM file_statuses
