SELECT table_name, column_name, value AS raw_value, count(*) AS row_count
FROM filled_typed_cells WHERE NOT is_readable GROUP BY ALL
