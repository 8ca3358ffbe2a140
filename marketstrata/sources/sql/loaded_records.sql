-- The records of the sound files, as maps of column name to value.
SELECT table_name, file_path, record, map(list(name), list(value)) AS cells FROM loaded_values GROUP BY ALL
