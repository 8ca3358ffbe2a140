SELECT *, (row_number() OVER (ORDER BY row_count DESC, table_name))::INT AS position
FROM (SELECT DISTINCT table_name, total_rows AS row_count FROM profile_completeness)
