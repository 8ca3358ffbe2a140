SELECT drop_id, file_name, ifnull(status, 'missing') AS status, record_count,
       count(record_count) OVER (PARTITION BY drop_id) = 9 AS drop_ready
FROM (SELECT DISTINCT drop_id, unnest((SELECT list(file_name) FROM expected_files)) AS file_name FROM csv_files)
FULL JOIN file_statuses USING (drop_id, file_name)
