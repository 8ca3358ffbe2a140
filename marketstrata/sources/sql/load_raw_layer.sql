WITH delivered AS (
    SELECT DISTINCT table_name, column_name, lower(column_name) AS name
    FROM file_headers JOIN file_statuses USING (file_path) WHERE status = 'sound'
), sizes AS (
    SELECT table_name, sum(record_count)::BIGINT AS row_count FROM file_statuses GROUP BY ALL
)
SELECT table_name, column_name, row_count, count(value) AS filled_count, count(DISTINCT value) AS distinct_count,
       ifnull(sum(length(value)), 0)::BIGINT AS total_chars
FROM delivered JOIN sizes USING (table_name) LEFT JOIN loaded_values USING (table_name, name)
GROUP BY ALL
